SELECT *, items / nullif(cohort_items, 0) AS item_share
FROM (
    SELECT month, bnf_subsection_code,
           sum(items)::BIGINT AS items,
           sum(net_cost)::DECIMAL(28, 5) AS net_cost,
           sum(actual_cost)::DECIMAL(28, 5) AS actual_cost,
           sum(quantity)::DECIMAL(28, 5) AS quantity,
           (sum(sum(items)) OVER (PARTITION BY month))::BIGINT AS cohort_items
    FROM facts
    WHERE bnf_section_code = '0501'
    GROUP BY month, bnf_subsection_code
)
