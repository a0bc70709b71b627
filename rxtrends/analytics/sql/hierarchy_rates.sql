SELECT level, left(upper_code, width) AS code, month, sum(items)::BIGINT AS items,
       coalesce(sum(actual_cost), 0)::DECIMAL(28, 5) AS actual_cost,
       1000 * sum(items)::DOUBLE / max(population) AS items_per_1000
FROM (
    SELECT *, unnest(['all', 'chapter', 'section', 'subsection', 'chemical']) AS level,
           unnest([0, 2, 4, 6, 9]) AS width
    FROM coded JOIN people USING (year)
)
GROUP BY ALL
