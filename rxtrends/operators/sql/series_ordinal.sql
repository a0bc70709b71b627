SELECT cohort, row_number() OVER (PARTITION BY cohort ORDER BY date) - 1 AS idx,
       date, items, items_per_1000
FROM standard_series
ORDER BY cohort, date
