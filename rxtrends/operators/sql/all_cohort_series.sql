SELECT * FROM standard_series
