WITH sums AS (
    SELECT month, practice_code, bnf_section_code, sum(items) AS items FROM coded GROUP BY ALL
),
shifted AS (SELECT * REPLACE ((month + INTERVAL 1 YEAR)::DATE AS month) FROM sums),
panel AS (
    SELECT *, count(*) OVER (PARTITION BY month) AS panel_practices
    FROM (SELECT month, practice_code FROM sums INTERSECT SELECT month, practice_code FROM shifted)
),
compared AS (
    SELECT month, practice_code, bnf_section_code,
           coalesce(sums.items, 0) AS later, coalesce(shifted.items, 0) AS earlier
    FROM sums FULL JOIN shifted USING (month, practice_code, bnf_section_code)
)
SELECT month, bnf_section_code, panel_practices,
       sum(later)::BIGINT AS items, sum(earlier)::BIGINT AS prior_items,
       if(sum(earlier) > 0, sum(later) / sum(earlier), NULL) AS growth_ratio,
       count(*) FILTER (later > earlier) AS practices_up
FROM compared JOIN panel USING (month, practice_code)
GROUP BY month, bnf_section_code, panel_practices
