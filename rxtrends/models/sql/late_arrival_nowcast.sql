WITH dated AS (
    SELECT cohort, month, coalesce(items, 0) AS items, received_at,
           min(received_at) OVER (PARTITION BY month) AS first_at
    FROM members
),
aged AS (
    SELECT cohort, month, items,
           date_diff('day', first_at, received_at) AS delay,
           date_diff('day', first_at, max(first_at) OVER ()) + 14 AS age
    FROM dated
),
recent AS (
    SELECT cohort, month, age::INT AS age_days,
           sum(if(delay <= age, items, 0))::BIGINT AS received_items,
           sum(items)::BIGINT AS final_items
    FROM aged
    WHERE age < 425
    GROUP BY ALL
),
growths AS (
    SELECT cohort, recent.month, sum(items) / sum(if(delay <= age_days, items, 0)) AS growth
    FROM recent JOIN aged USING (cohort)
    WHERE age >= 425 AND delay <= age
    GROUP BY cohort, recent.month, aged.month
    HAVING sum(if(delay <= age_days, items, 0)) > 0
),
factors AS (
    SELECT cohort, month, median(growth) AS usual, list(growth ORDER BY growth) AS in_order,
           nullif((count(*) + 1) // 20, 0) AS outside
    FROM growths
    GROUP BY ALL
)
SELECT recent.*,
       received_items * usual AS nowcast_items,
       received_items * in_order[outside] AS nowcast_low,
       received_items * in_order[-outside] AS nowcast_high
FROM recent LEFT JOIN factors USING (cohort, month)
