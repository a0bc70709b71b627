WITH prices AS (
    SELECT bnf_code, month, sum(total_quantity)::DECIMAL(28, 5) AS quantity,
           sum(nic)::DOUBLE / sum(total_quantity)::DOUBLE AS unit_price
    FROM coded
    WHERE nic > 0 AND total_quantity > 0
    GROUP BY ALL
),
with_usual AS (
    SELECT later.*, median(earlier.unit_price) AS usual_price
    FROM prices AS later
    JOIN prices AS earlier
        ON earlier.bnf_code = later.bnf_code
        AND date_diff('month', earlier.month, later.month) BETWEEN 1 AND 12
    GROUP BY ALL
    HAVING count(*) >= 6
)
SELECT *, (unit_price - usual_price) * quantity::DOUBLE AS excess_cost
FROM with_usual
WHERE unit_price > 2 * usual_price
