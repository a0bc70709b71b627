WITH known AS (SELECT * FROM chemical_months SEMI JOIN people USING (year)),
established AS (
    SELECT chemical FROM known WHERE year BETWEEN 2014 AND 2019 GROUP BY ALL HAVING count(*) >= 24
),
rates AS (
    SELECT chemical, month, year, month(month) AS month_num, 12 * year + month(month) AS elapsed,
           1000 * coalesce(items, 0)::DOUBLE / population AS rate
    FROM (SELECT * FROM established, (SELECT DISTINCT month, year FROM known))
    JOIN people USING (year)
    LEFT JOIN known USING (chemical, month, year)
),
seasons AS (
    SELECT chemical, month_num, avg(rate) AS mean_rate, avg(elapsed) AS mean_elapsed,
           sum(regr_sxy(rate, elapsed)) OVER (PARTITION BY chemical)
               / sum(regr_sxx(rate, elapsed)) OVER (PARTITION BY chemical) AS slope
    FROM rates
    WHERE year BETWEEN 2014 AND 2019
    GROUP BY chemical, month_num
)
SELECT chemical, month, rate AS items_per_1000,
       mean_rate + slope * (elapsed - mean_elapsed) AS expected_per_1000
FROM rates LEFT JOIN seasons USING (chemical, month_num)
WHERE year >= 2020
