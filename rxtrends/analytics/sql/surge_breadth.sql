WITH reports AS (
    SELECT practice_code, month, year, month(month) AS month_num,
           sum(if(bnf_section_code = '0501', items, 0))::BIGINT AS items
    FROM coded
    GROUP BY ALL
),
baselines AS (
    SELECT practice_code, month_num, avg(items) AS usual
    FROM reports
    WHERE year BETWEEN 2014 AND 2019
    GROUP BY ALL
),
compared AS (
    SELECT month, items, usual,
           if(sum(usual) OVER one_month > 0,
              sum(items) OVER one_month / sum(usual) OVER one_month, NULL) AS item_ratio
    FROM reports JOIN baselines USING (practice_code, month_num)
    WHERE year >= 2020
    WINDOW one_month AS (PARTITION BY month)
)
SELECT month, count(*) AS practices, count(*) FILTER (items > usual) AS practices_above,
       sum(items)::BIGINT AS items, sum(usual) AS expected_items, item_ratio,
       sqrt(count(*) * var_samp(items - item_ratio * usual)) / sum(usual) AS standard_error
FROM compared
GROUP BY month, item_ratio
