WITH rates AS (
    SELECT cohort, date, month(date) AS month_num, coalesce(items_per_1000, 0) AS items_per_1000
    FROM standard_series
),
usual AS (
    SELECT cohort, month_num, avg(items_per_1000) AS baseline_per_1000
    FROM rates
    WHERE year(date) BETWEEN 2014 AND 2019
    GROUP BY ALL
)
SELECT cohort, date, items_per_1000, baseline_per_1000,
       items_per_1000 / nullif(baseline_per_1000, 0) AS rate_ratio
FROM rates LEFT JOIN usual USING (cohort, month_num)
WHERE year(date) >= 2020
