SELECT cohort, month AS date,
       sum(items)::BIGINT AS items,
       1000 * sum(items)::DOUBLE / population AS items_per_1000
FROM counted JOIN list_members USING (upper_code) JOIN people USING (year)
GROUP BY cohort, month, population
