SELECT month AS date, sum(items)::BIGINT AS items
FROM counted
WHERE bnf_section_code = '0501'
GROUP BY month
