WITH names AS (
    SELECT bnf_code, month AS valid_from, bnf_name, liquid
    FROM coded
    WHERE bnf_name IS NOT NULL
    GROUP BY bnf_code, month, bnf_name, liquid
    QUALIFY row_number() OVER (PARTITION BY bnf_code, month ORDER BY count(*) DESC, bnf_name) = 1
),
changes AS (
    SELECT *
    FROM names
    QUALIFY bnf_name IS DISTINCT FROM lag(bnf_name) OVER (PARTITION BY bnf_code ORDER BY valid_from)
)
SELECT bnf_code, valid_from, lead(valid_from) OVER in_order AS valid_to, bnf_name, liquid,
       coalesce(liquid <> lag(liquid) OVER in_order, false) AS liquid_changed
FROM changes
WINDOW in_order AS (PARTITION BY bnf_code ORDER BY valid_from)
