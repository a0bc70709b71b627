SELECT practice_code, month AS valid_from,
       lead(month) OVER (PARTITION BY practice_code ORDER BY month) AS valid_to,
       pco_code, previous_pco_code
FROM (
    SELECT *, lag(pco_code) OVER (PARTITION BY practice_code ORDER BY month) AS previous_pco_code
    FROM monthly_areas
)
WHERE pco_code IS DISTINCT FROM previous_pco_code
