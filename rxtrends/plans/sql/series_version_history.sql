WITH days AS (
    SELECT month, day, max(max(issue_no)) OVER in_order AS issue_no,
           lead(day) OVER in_order AS next_day
    FROM (SELECT month, received_at::DATE AS day, issue_no FROM every_issue)
    GROUP BY month, day
    WINDOW in_order AS (PARTITION BY month ORDER BY day)
),
states AS (
    SELECT cohort, days.month AS date, day, next_day, days.issue_no,
           coalesce(sum(items), 0)::BIGINT AS items
    FROM days JOIN issue_members USING (month, issue_no)
    WHERE received_at::DATE <= day
    GROUP BY ALL
),
changes AS (
    SELECT *,
           (issue_no, items) IS DISTINCT FROM
               lag((issue_no, items)) OVER (PARTITION BY cohort, date ORDER BY day) AS is_change
    FROM states
)
SELECT cohort, date, min(day) AS valid_from, last(next_day ORDER BY day) AS valid_to,
       issue_no, items
FROM (
    SELECT *, sum(is_change::INT) OVER (PARTITION BY cohort, date ORDER BY day) AS run FROM changes
)
GROUP BY cohort, date, run, issue_no, items
