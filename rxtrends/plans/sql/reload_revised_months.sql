SELECT issue_rollups.*
FROM issue_rollups
JOIN (SELECT month, max(issue_no) AS issue_no FROM every_issue GROUP BY month)
    USING (month, issue_no)
