WITH shares AS (
    SELECT year, practice_code, sum(if(bnf_section_code = '0501', items, 0)) / sum(items) AS share
    FROM coded
    GROUP BY ALL
    HAVING sum(items) >= 100
),
ranked AS (
    SELECT year, practice_code,
           rank() OVER (PARTITION BY year ORDER BY share) - 1 AS below,
           count(*) OVER (PARTITION BY year) - 1 AS rest
    FROM shares
),
quintiles AS (
    SELECT year, practice_code, if(below = 0, 1, (5 * below + rest - 1) // rest)::INT AS quintile
    FROM ranked
)
SELECT now.year, before.quintile AS prior_quintile, now.quintile, count(*) AS practices,
       count(*) / sum(count(*)) OVER (PARTITION BY now.year, before.quintile) AS move_share
FROM quintiles AS now
JOIN quintiles AS before ON before.practice_code = now.practice_code AND before.year = now.year - 1
GROUP BY now.year, before.quintile, now.quintile
