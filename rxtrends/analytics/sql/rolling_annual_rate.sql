WITH sums AS (SELECT bnf_code, month, sum(items) AS items FROM coded GROUP BY ALL),
spans AS (
    SELECT bnf_code,
           unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM sums
    GROUP BY bnf_code
),
filled AS (
    SELECT bnf_code, month, coalesce(items, 0)::BIGINT AS items
    FROM spans LEFT JOIN sums USING (bnf_code, month)
)
SELECT filled.*,
       (sum(items) OVER (PARTITION BY bnf_code, year(month) ORDER BY month))::BIGINT
           AS year_to_date_items,
       if(count(*) OVER twelve = 12, sum(items) OVER twelve, NULL)::BIGINT AS rolling_items,
       1000 * rolling_items::DOUBLE / population AS rolling_per_1000
FROM filled LEFT JOIN people ON year = year(month)
WINDOW twelve AS (PARTITION BY bnf_code ORDER BY month ROWS 11 PRECEDING)
