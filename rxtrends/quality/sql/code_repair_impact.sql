WITH tidy AS (
    SELECT month, bnf_name, liquid, items, trim(coalesce(upper_code, ''), ' ') AS code,
           regexp_full_match(code, '[A-Z0-9]{11}|[A-Z0-9]{15}') AS valid
    FROM counted
),
usual AS (
    SELECT bnf_name, code AS usual_code
    FROM tidy
    WHERE valid AND trim(bnf_name, ' ') <> ''
    GROUP BY bnf_name, code
    QUALIFY row_number() OVER (PARTITION BY bnf_name ORDER BY count(*) DESC, code) = 1
),
repaired AS (
    SELECT month, liquid, items,
           if(NOT valid AND starts_with(usual_code, code), usual_code, code) AS code
    FROM tidy LEFT JOIN usual USING (bnf_name)
),
both_ways AS (
    SELECT cohort, month, items AS before, 0 AS after FROM members
    UNION ALL
    SELECT cohort, month, 0, items
    FROM repaired
    JOIN standard_cohorts
        ON starts_with(code, prefix)
        AND (family = '' OR left(code, 9) NOT IN ('0501011P0', '0501050B0', '0501050C0'))
        AND (form = '' OR liquid)
)
SELECT cohort, month,
       coalesce(sum(before), 0)::BIGINT AS items,
       coalesce(sum(after), 0)::BIGINT AS repaired_items,
       repaired_items - items AS missed_items
FROM both_ways
GROUP BY cohort, month
