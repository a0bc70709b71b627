WITH ceilings AS (
    SELECT chemical, month(month) AS month_num, max(items) AS record
    FROM chemical_months
    WHERE year BETWEEN 2014 AND 2019
    GROUP BY ALL
),
high AS (
    SELECT *,
           lag(month) OVER (PARTITION BY chemical ORDER BY month)
               IS DISTINCT FROM month - INTERVAL 1 MONTH AS starts_run
    FROM (SELECT *, month(month) AS month_num FROM chemical_months)
    JOIN ceilings USING (chemical, month_num)
    WHERE year >= 2020 AND items > record
)
SELECT chemical, min(month) AS run_start, max(month) AS run_end, count(*)::INT AS run_months,
       sum(items)::BIGINT AS items, (sum(items) - sum(record))::BIGINT AS excess_items
FROM (SELECT *, count_if(starts_run) OVER (PARTITION BY chemical ORDER BY month) AS run FROM high)
GROUP BY chemical, run
HAVING count(*) >= 3
