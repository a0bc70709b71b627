WITH winters AS (
    SELECT regional_office_code, year - (month(month) < 12)::INT AS winter_year,
           if(chemical IN ('0501011P0', '0501050B0', '0501050C0'), chemical, 'other') AS drug_group,
           liquid, sum(items)::BIGINT AS items
    FROM coded
    WHERE bnf_section_code = '0501' AND month(month) IN (12, 1, 2)
    GROUP BY ALL
)
SELECT *,
       if(sum(items) OVER winter > 0, items / sum(items) OVER winter, NULL) AS winter_share,
       sum(if(winter_year BETWEEN 2014 AND 2018, items, 0)) OVER drugs / 5 AS baseline_items,
       if(baseline_items > 0, items / baseline_items, NULL) AS baseline_ratio
FROM winters
WINDOW winter AS (PARTITION BY regional_office_code, winter_year),
       drugs AS (PARTITION BY regional_office_code, drug_group, liquid)
