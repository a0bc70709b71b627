WITH months AS (
    SELECT day::DATE AS month, 'EPD_' || strftime(day, '%Y%m') AS month_key
    FROM generate_series(DATE '2014-01-01', DATE '2024-02-01', INTERVAL 1 MONTH) AS days (day)
),
described AS (
    SELECT file_name AS month_key,
           (SELECT count(*) FROM epd_lines WHERE file_id = epd_files.file_id) AS line_count,
           list_filter(
               ['ACTUAL_COST', 'BNF_CHAPTER_PLUS_CODE', 'BNF_CODE', 'BNF_DESCRIPTION', 'ITEMS',
                'NIC', 'PRACTICE_CODE', 'TOTAL_QUANTITY'],
               lambda name: NOT list_has_any(
                   regexp_extract_all(upper(header) || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
                   [name, '"' || name || '"']
               )
           ) AS absent
    FROM epd_files
),
found AS (
    SELECT month, month_key, count(line_count) AS files,
           coalesce(sum(line_count), 0)::BIGINT AS lines, any_value(absent) AS absent
    FROM months LEFT JOIN described USING (month_key)
    GROUP BY month, month_key
)
SELECT month, month_key, files, lines,
       CASE WHEN files = 0 THEN 'missing'
            WHEN files > 1 THEN 'ambiguous'
            WHEN len(absent) > 0 THEN 'bad_header'
            WHEN lines = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       if(status = 'bad_header', array_to_string(absent, ','), NULL) AS missing_columns
FROM found
