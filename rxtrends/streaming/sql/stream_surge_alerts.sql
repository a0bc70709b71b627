WITH used AS (
    SELECT * FROM counted WHERE pco_code IS NOT NULL AND bnf_section_code = '0501' AND items > 0
),
baselines AS (
    SELECT pco_code, month(month) AS month_num, sum(items) AS six_years
    FROM used
    WHERE year BETWEEN 2014 AND 2019
    GROUP BY ALL
),
running AS (
    SELECT pco_code, month, month(month) AS month_num, received_at,
           sum(items) OVER (PARTITION BY pco_code, month ORDER BY received_at) AS so_far
    FROM used
    WHERE year >= 2020
)
SELECT pco_code, month, min(received_at) AS alert_at, min(so_far)::BIGINT AS items_at_alert,
       six_years / 6 AS baseline_items
FROM running JOIN baselines USING (pco_code, month_num)
WHERE 12 * so_far > 3 * six_years
GROUP BY pco_code, month, six_years
