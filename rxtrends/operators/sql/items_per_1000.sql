SELECT month AS date,
       sum(items)::BIGINT AS items,
       1000 * sum(items)::DOUBLE / max(population) AS items_per_1000
FROM facts
WHERE bnf_section_code = '0501'
GROUP BY month
ORDER BY month
