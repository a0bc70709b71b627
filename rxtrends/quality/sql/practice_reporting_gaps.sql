WITH reports AS (
    SELECT practice_code, month AS last_report,
           lead(month) OVER (PARTITION BY practice_code ORDER BY month) AS next_report
    FROM (SELECT DISTINCT practice_code, month FROM counted)
)
SELECT practice_code, min(month) AS gap_start, max(month) AS gap_end,
       count(*)::INT AS months_missing
FROM reports
JOIN (SELECT DISTINCT month FROM counted) ON month > last_report AND month < next_report
GROUP BY practice_code, last_report
