SELECT month, count(*) AS row_count, count(DISTINCT practice_code) AS practices,
       count(*) FILTER (practice_code IS NULL) AS null_practice,
       count(*) FILTER (practice_code LIKE '%998') AS excluded_practice,
       count(*) FILTER (regexp_full_match(bnf_code, '[A-Z0-9]{11}|[A-Z0-9]{15}') IS NOT TRUE)
           AS bad_code,
       count(*) FILTER (bnf_description IS NULL) AS null_description,
       count(*) FILTER (
           items IS NULL OR nic IS NULL OR actual_cost IS NULL OR total_quantity IS NULL
       ) AS null_measure,
       count(*) FILTER (items < 0) AS negative_items,
       count(*) - count(DISTINCT (
           regional_office_code, pco_code, practice_code, bnf_code, bnf_chapter_plus_code,
           bnf_description, items, nic, actual_cost, total_quantity
       )) AS surplus_copies
FROM epd_raw
GROUP BY month
