WITH lines AS (
    SELECT line_no,
           list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
               lambda field: upper(regexp_replace(field, '^"(.*)"$', '\1'))
           ) AS fields
    FROM population_lines
    WHERE file_name = 'pop_next.csv'
),
figures AS (
    SELECT body.line_no,
           body.fields[list_position(head.fields, 'CDID')] AS cdid,
           body.fields[list_position(head.fields, 'ENPOP')] AS enpop
    FROM lines AS body JOIN lines AS head ON head.line_no = 2 AND body.line_no >= 8
),
released AS (
    SELECT cdid::BIGINT AS year, arg_max(enpop, line_no)::BIGINT AS new_population
    FROM figures
    WHERE regexp_full_match(cdid, '0*[1-9][0-9]*') AND regexp_full_match(enpop, '0*[1-9][0-9]*')
    GROUP BY ALL
)
SELECT bnf_section_code, month, sum(items)::BIGINT AS items,
       population AS old_population, new_population,
       1000 * sum(items)::DOUBLE / population AS old_items_per_1000,
       1000 * sum(items)::DOUBLE / new_population AS new_items_per_1000
FROM coded JOIN released USING (year) LEFT JOIN people USING (year)
WHERE population IS DISTINCT FROM new_population
GROUP BY bnf_section_code, month, population, new_population
