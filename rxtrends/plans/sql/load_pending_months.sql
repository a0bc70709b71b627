WITH chosen AS (SELECT month, min(issue_no) AS issue_no FROM every_issue GROUP BY month)
SELECT month,
       if(issue_no = 1 AND month <= DATE '2023-02-01', 'skipped', 'loaded') AS status,
       issue_no,
       count(issue_rollups.month) AS stored_rows,
       coalesce(sum(items), 0)::BIGINT AS items
FROM chosen LEFT JOIN issue_rollups USING (month, issue_no)
GROUP BY month, issue_no
