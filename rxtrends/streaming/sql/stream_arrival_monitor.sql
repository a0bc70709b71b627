SELECT *,
       (received_day - min(received_day) OVER whole)::INT AS days_after_first,
       days_after_first > 14 AS late,
       sum(row_count) OVER (whole ORDER BY received_day) / sum(row_count) OVER whole
           AS share_arrived
FROM (
    SELECT month, received_at::DATE AS received_day, count(*) AS row_count,
           coalesce(sum(items), 0)::BIGINT AS items
    FROM epd_raw
    GROUP BY ALL
)
WINDOW whole AS (PARTITION BY month)
