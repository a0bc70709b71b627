SELECT * EXCLUDE (population),
       1000 * actual_cost::DOUBLE / population AS spend_per_1000,
       if(items > 0, actual_cost::DOUBLE / items, NULL) AS cost_per_item,
       if(net_cost > 0, actual_cost::DOUBLE / net_cost::DOUBLE, NULL) AS paid_share
FROM (
    SELECT bnf_section_code, coded.year, population, count(DISTINCT month)::INT AS months_seen,
           sum(items)::BIGINT AS items,
           coalesce(sum(nic), 0)::DECIMAL(28, 5) AS net_cost,
           coalesce(sum(actual_cost), 0)::DECIMAL(28, 5) AS actual_cost
    FROM coded JOIN people USING (year)
    GROUP BY ALL
)
