WITH rates AS (
    SELECT chemical, month, items, 1000 * items::DOUBLE / population AS items_per_1000
    FROM chemical_months JOIN people USING (year)
)
SELECT later.*, earlier.items_per_1000 AS prior_per_1000,
       later.items_per_1000 / nullif(earlier.items_per_1000, 0) AS rate_ratio
FROM rates AS later
LEFT JOIN rates AS earlier
    ON earlier.chemical = later.chemical AND earlier.month + INTERVAL 1 YEAR = later.month
