PIVOT (
    SELECT practice_code, month(month)::INT AS month_num, strftime(month, '%b') AS months,
           'y' || year AS label, sum(items)::BIGINT AS items
    FROM counted
    WHERE bnf_section_code = '0501' AND year BETWEEN 2014 AND 2023
    GROUP BY ALL
)
ON label IN (y2014, y2015, y2016, y2017, y2018, y2019, y2020, y2021, y2022, y2023)
USING max(items)
