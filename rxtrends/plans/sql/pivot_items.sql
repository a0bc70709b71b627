PIVOT (
    SELECT cohort, month(date)::INT AS month_num, strftime(date, '%b') AS months,
           'y' || year(date) AS label, items
    FROM standard_series
    WHERE year(date) BETWEEN 2014 AND 2023
)
ON label IN (y2014, y2015, y2016, y2017, y2018, y2019, y2020, y2021, y2022, y2023)
USING max(items)
