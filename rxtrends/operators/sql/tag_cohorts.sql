SELECT cohort, month, bnf_code, bnf_chapter, bnf_name, sum(items)::BIGINT AS items
FROM members JOIN people USING (year)
GROUP BY ALL
