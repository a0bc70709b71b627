WITH sums AS (
    SELECT month, practice_code, bnf_section_code, sum(items) AS items FROM coded GROUP BY ALL
),
participants AS (
    SELECT month, practice_code, sum(items) AS all_items FROM sums GROUP BY ALL HAVING all_items > 0
),
sections AS (
    SELECT DISTINCT month, bnf_section_code FROM sums JOIN participants USING (month, practice_code)
),
deciles AS (
    SELECT month, bnf_section_code, count(*) AS practices,
           quantile_cont(
               1000 * coalesce(items, 0)::DOUBLE / all_items,
               [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
           ) AS cuts
    FROM participants
    JOIN sections USING (month)
    LEFT JOIN sums USING (month, practice_code, bnf_section_code)
    GROUP BY ALL
)
SELECT month, bnf_section_code, unnest(range(10, 100, 10))::INT AS percentile, practices,
       unnest(cuts) AS per_1000_items
FROM deciles
