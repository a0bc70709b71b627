WITH restated AS (
    SELECT *
    FROM issue_series
    JOIN (SELECT month AS date, max(issue_no) AS issue_no FROM every_issue GROUP BY month)
        USING (date, issue_no)
)
SELECT cohort, date,
       CASE WHEN earlier.cohort IS NULL THEN 'inserted'
            WHEN restated.cohort IS NULL THEN 'deleted'
            WHEN earlier.items IS DISTINCT FROM restated.items THEN 'updated'
            ELSE 'unchanged' END AS action,
       restated.items, restated.items_per_1000
FROM standard_series AS earlier FULL JOIN restated USING (cohort, date)
