WITH yearly AS (
    SELECT bnf_code, year, sum(nic) AS cost, sum(total_quantity)::DOUBLE AS quantity
    FROM coded
    WHERE nic > 0 AND total_quantity > 0
    GROUP BY ALL
),
compared AS (
    SELECT left(bnf_code, 4) AS bnf_section_code, year, later.cost, earlier.cost AS prior_cost,
           later.quantity * earlier.cost::DOUBLE / earlier.quantity AS at_prior_price
    FROM yearly AS later
    FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM yearly) AS earlier USING (bnf_code, year)
)
SELECT bnf_section_code, year,
       sum(cost)::DECIMAL(28, 5) AS net_cost,
       sum(prior_cost)::DECIMAL(28, 5) AS prior_net_cost,
       coalesce(sum(cost) FILTER (prior_cost IS NULL), 0)::DECIMAL(28, 5) AS new_cost,
       coalesce(sum(prior_cost) FILTER (cost IS NULL), 0)::DECIMAL(28, 5) AS dropped_cost,
       sum(at_prior_price) / sum(prior_cost) FILTER (cost IS NOT NULL) AS volume_index,
       sum(cost) FILTER (prior_cost IS NOT NULL) / sum(at_prior_price) AS price_index
FROM compared
GROUP BY bnf_section_code, year
HAVING count(cost) > 0 AND count(prior_cost) > 0
