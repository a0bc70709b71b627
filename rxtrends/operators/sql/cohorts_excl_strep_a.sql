SELECT * FROM standard_series WHERE starts_with(cohort, 'exsa_')
