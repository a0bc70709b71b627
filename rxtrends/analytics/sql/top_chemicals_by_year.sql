WITH ranked AS (
    SELECT year, left(chemical, 2) AS bnf_chapter_code,
           (row_number() OVER (chapter ORDER BY items DESC, chemical))::INT AS rank,
           chemical, items,
           if(sum(items) OVER chapter > 0, items / sum(items) OVER chapter, NULL) AS chapter_share
    FROM (SELECT year, chemical, sum(items)::BIGINT AS items FROM coded GROUP BY ALL)
    WINDOW chapter AS (PARTITION BY year, left(chemical, 2))
)
SELECT later.*, earlier.rank AS prior_rank
FROM ranked AS later
LEFT JOIN ranked AS earlier ON earlier.chemical = later.chemical AND earlier.year = later.year - 1
WHERE later.rank <= 10
