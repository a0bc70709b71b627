WITH RECURSIVE uses AS (
    SELECT trim(upper_code, ' ') AS code,
           translate(
               trim(bnf_name, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
           ) AS name,
           sum(items) AS items
    FROM coded
    WHERE length(trim(upper_code, ' ')) >= 11
    GROUP BY ALL
),
links AS (
    SELECT DISTINCT a.code, b.code AS other
    FROM uses AS a JOIN uses AS b USING (name)
    WHERE name <> ''
),
reach (code, reached) AS (
    SELECT DISTINCT code, code FROM uses
    UNION
    SELECT reach.code, links.other FROM reach JOIN links ON links.code = reach.reached
)
SELECT code AS bnf_code, lineage_code, count(*) OVER lineage AS lineage_size,
       (sum(items) OVER lineage)::BIGINT AS lineage_items
FROM (SELECT code, min(reached) AS lineage_code FROM reach GROUP BY code)
JOIN (SELECT code, sum(items) AS items FROM uses GROUP BY code) USING (code)
WINDOW lineage AS (PARTITION BY lineage_code)
