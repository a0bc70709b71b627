WITH used AS (
    SELECT DISTINCT practice_code, month,
           if(regexp_full_match(trim(upper_code, ' '), '[A-Z0-9]{15}|[A-Z0-9]{11}'),
              left(trim(upper_code, ' '), 9), NULL) AS chemical
    FROM coded
    WHERE items > 0
),
lives AS (
    SELECT practice_code, min(month) AS opened, max(month) AS closed FROM used GROUP BY ALL
),
open_months AS (
    SELECT unnest(generate_series(opened, closed, INTERVAL 1 MONTH)) AS month FROM lives
),
adoptions AS (
    SELECT practice_code, chemical, min(month) AS month FROM used GROUP BY ALL
),
steps AS (
    SELECT chemical, month, count(*) AS new_adopters,
           min(month) OVER (PARTITION BY chemical) AS launch
    FROM adoptions
    GROUP BY chemical, month
)
SELECT *, adopters / open_practices AS adoption_share
FROM (
    SELECT chemical, month, date_diff('month', launch, month)::INT AS months_since_launch,
           new_adopters,
           (SELECT count(*)
            FROM adoptions JOIN lives USING (practice_code)
            WHERE adoptions.chemical = steps.chemical
              AND steps.month BETWEEN adoptions.month AND closed) AS adopters,
           (SELECT count(*) FROM lives WHERE month BETWEEN opened AND closed) AS open_practices
    FROM steps
    WHERE launch >= (SELECT min(month) + INTERVAL 12 MONTH FROM used)
      AND pow((SELECT avg((open_months.month >= launch)::INT) FROM open_months),
              (SELECT count(*) FROM used WHERE used.chemical = steps.chemical)) < 1e-6
)
