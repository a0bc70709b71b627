WITH totals AS (
    SELECT year, practice_code, sum(items)::BIGINT AS items,
           sum(if(bnf_section_code = '0501', items, 0))::BIGINT AS antibacterial_items
    FROM coded
    GROUP BY year, practice_code
    HAVING sum(items) >= 100
),
shares AS (
    SELECT *, antibacterial_items / items AS share,
           median(antibacterial_items / items) OVER (PARTITION BY year) AS median_share
    FROM totals
)
SELECT *, median(abs(share - median_share)) OVER (PARTITION BY year) AS median_deviation,
       CASE WHEN share - median_share > 4.5 * median_deviation THEN 'high'
            WHEN median_share - share > 4.5 * median_deviation THEN 'low'
            ELSE 'usual' END AS flag
FROM shares
