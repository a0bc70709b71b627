WITH listed AS (
    SELECT cohort, upper_code, items, count(*) OVER (PARTITION BY cohort) AS all_codes
    FROM list_members
    JOIN (SELECT upper_code, sum(items) AS items FROM coded GROUP BY ALL) USING (upper_code)
),
pairs AS (
    SELECT a.cohort, b.cohort AS other_cohort,
           count(*) AS shared_codes, sum(a.items)::BIGINT AS shared_items,
           count(*) / (max(a.all_codes) + max(b.all_codes) - count(*)) AS code_jaccard
    FROM listed AS a JOIN listed AS b ON a.upper_code = b.upper_code AND a.cohort <> b.cohort
    GROUP BY a.cohort, b.cohort
)
SELECT *,
       (row_number() OVER (PARTITION BY cohort ORDER BY code_jaccard DESC, other_cohort))::INT
           AS rank
FROM pairs
QUALIFY rank <= 3
