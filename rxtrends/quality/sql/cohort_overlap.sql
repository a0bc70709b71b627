WITH listed AS (
    SELECT cohort, upper_code, items,
           count(*) OVER (PARTITION BY cohort) AS all_codes,
           (sum(items) OVER (PARTITION BY cohort))::BIGINT AS all_items
    FROM list_members
    JOIN (SELECT upper_code, sum(items) AS items FROM coded GROUP BY ALL) USING (upper_code)
)
SELECT a.cohort AS cohort_a, b.cohort AS cohort_b,
       count(*) AS shared_codes, sum(a.items)::BIGINT AS shared_items,
       max(a.all_items) AS items_a, max(b.all_items) AS items_b,
       count(*) / (max(a.all_codes) + max(b.all_codes) - count(*)) AS code_jaccard
FROM listed AS a JOIN listed AS b ON a.upper_code = b.upper_code AND a.cohort < b.cohort
GROUP BY a.cohort, b.cohort
