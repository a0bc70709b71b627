SELECT issue_rollups.* EXCLUDE (issue_no), year::INT AS year, population
FROM issue_rollups
JOIN (SELECT month, max(issue_no) AS issue_no FROM every_issue GROUP BY month)
    USING (month, issue_no)
JOIN people ON year = year(month)
