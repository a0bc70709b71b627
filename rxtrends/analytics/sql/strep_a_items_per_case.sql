WITH areas AS (
    SELECT pco_code, month, year,
           sum(if(chemical IN ('0501011P0', '0501050B0', '0501050C0'), items, 0))::BIGINT AS items
    FROM coded
    WHERE bnf_code LIKE '0501%' AND pco_code IS NOT NULL
    GROUP BY ALL
),
baselines AS (
    SELECT pco_code, sum(items) / sum(cases) AS usual
    FROM areas JOIN strep_a_cases USING (pco_code, month)
    WHERE year BETWEEN 2014 AND 2019 AND cases IS NOT NULL
    GROUP BY pco_code
    HAVING sum(items) > 0 AND sum(cases) > 0
)
SELECT pco_code, month, items, cases,
       1000 * items::DOUBLE / nullif(residents, 0) AS items_per_1000,
       1000 * cases::DOUBLE / nullif(residents, 0) AS cases_per_1000,
       if(cases > 0, items / cases / usual, NULL) AS against_usual
FROM areas
LEFT JOIN strep_a_cases USING (pco_code, month)
LEFT JOIN area_population USING (pco_code, year)
LEFT JOIN baselines USING (pco_code)
