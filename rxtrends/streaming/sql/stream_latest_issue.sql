SELECT month, bnf_section_code, issue_no,
       coalesce(sum(items), 0)::BIGINT AS items,
       coalesce(sum(actual_cost), 0)::DECIMAL(28, 5) AS actual_cost
FROM latest_counted
WHERE bnf_code IS NOT NULL
GROUP BY ALL
