WITH sums AS (SELECT bnf_code, month, sum(items)::BIGINT AS items FROM coded GROUP BY ALL),
shifted AS (SELECT bnf_code, (month + INTERVAL 1 YEAR)::DATE AS month, items FROM sums),
compared AS (
    SELECT month, left(bnf_code, 4) AS bnf_section_code, bnf_code,
           coalesce(sums.items, 0) AS items, coalesce(shifted.items, 0) AS prior_items
    FROM sums FULL JOIN shifted USING (bnf_code, month)
    WHERE month IN (SELECT month FROM sums INTERSECT SELECT month FROM shifted)
)
SELECT month, bnf_section_code,
       (row_number() OVER (section ORDER BY abs(items - prior_items) DESC, bnf_code))::INT AS rank,
       bnf_code, items, prior_items, items - prior_items AS item_change,
       (sum(items - prior_items) OVER section)::BIGINT AS section_change
FROM compared
WINDOW section AS (PARTITION BY month, bnf_section_code)
QUALIFY rank <= 5 AND item_change <> 0
