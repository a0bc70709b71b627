SELECT pco_code, year, bnf_code, sum(items)::BIGINT AS estimated_items,
       (sum(sum(items)) OVER (PARTITION BY pco_code, year))::BIGINT AS total_items
FROM coded
WHERE items > 0 AND pco_code IS NOT NULL
GROUP BY pco_code, year, bnf_code
QUALIFY 100 * estimated_items::HUGEINT >= total_items
