WITH names AS (
    SELECT bnf_code, bnf_name
    FROM coded
    WHERE bnf_name IS NOT NULL
    GROUP BY bnf_code, month, bnf_name
    QUALIFY row_number() OVER (
        PARTITION BY bnf_code ORDER BY month DESC, count(*) DESC, bnf_name
    ) = 1
)
SELECT bnf_code, names.bnf_name, min(month) AS first_month, max(month) AS last_month,
       count(DISTINCT month)::INT AS months_seen, sum(items)::BIGINT AS items
FROM coded LEFT JOIN names USING (bnf_code)
GROUP BY ALL
