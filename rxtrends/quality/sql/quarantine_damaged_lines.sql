WITH split AS (
    SELECT file_id, file_name, line, header,
           list_transform(
               regexp_extract_all(header || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
               lambda name: upper(trim(name, '"'))
           ) AS names,
           list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
               lambda field: regexp_replace(field, '^"(.*)"$', '\1')
           ) AS fields
    FROM epd_lines JOIN epd_files USING (file_id)
    WHERE line <> ''
)
SELECT file_id, file_name, line,
       CASE WHEN line = header THEN 'repeated_header'
            WHEN NOT regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),)*')
                OR len(fields) <> len(names) THEN 'bad_shape'
            WHEN NOT regexp_full_match(fields[list_position(names, 'ITEMS')], '(-?[0-9]{1,18})?')
                OR list_bool_or(list_transform(
                    ['NIC', 'ACTUAL_COST', 'TOTAL_QUANTITY'],
                    lambda name: NOT regexp_full_match(
                        fields[list_position(names, name)], '(-?[0-9]{1,13}(\.[0-9]{1,5})?)?'
                    )
                )) THEN 'bad_number'
       END AS reason
FROM split
WHERE reason IS NOT NULL
