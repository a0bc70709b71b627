WITH pairs AS (
    SELECT month, issue_no, lag(issue_no) OVER (PARTITION BY month ORDER BY issue_no) AS previous
    FROM (SELECT DISTINCT month, issue_no FROM every_issue)
    QUALIFY issue_no > 1
),
sums AS (
    SELECT month, issue_no AS summed_issue, bnf_code,
           coalesce(sum(items), 0)::BIGINT AS items,
           coalesce(sum(actual_cost), 0)::DECIMAL(28, 5) AS cost
    FROM every_issue
    WHERE counts AND bnf_code IS NOT NULL
    GROUP BY ALL
),
older AS (SELECT * FROM pairs JOIN sums USING (month) WHERE summed_issue = previous),
newer AS (SELECT * FROM pairs JOIN sums USING (month) WHERE summed_issue = issue_no)
SELECT month, issue_no, bnf_code,
       CASE WHEN older.items IS NULL THEN 'added'
            WHEN newer.items IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       older.items AS old_items, newer.items AS new_items,
       older.cost AS old_actual_cost, newer.cost AS new_actual_cost
FROM older FULL JOIN newer USING (month, issue_no, bnf_code)
WHERE older.items IS DISTINCT FROM newer.items OR older.cost IS DISTINCT FROM newer.cost
