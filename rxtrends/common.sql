-- Relations that the statements in the sql folders share.
every_issue AS (
    SELECT *,
           bnf_chapter_plus_code AS bnf_chapter,
           bnf_description AS bnf_name,
           left(bnf_code, 2) AS bnf_chapter_code,
           left(bnf_code, 4) AS bnf_section_code,
           left(bnf_code, 6) AS bnf_subsection_code,
           translate(bnf_code, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
               AS upper_code,
           year(month)::INT AS year,
           coalesce(practice_code NOT LIKE '%998', false) AS counts,
           coalesce(
               regexp_matches(bnf_description, ' susp |suspension|drop|solution| soln |[0-9].ml')
               AND NOT regexp_matches(bnf_description, ' cap | tab | capsule|tablet'),
               false
           ) AS liquid
    FROM (SELECT *, 1 AS issue_no FROM epd_raw UNION ALL BY NAME SELECT * FROM epd_reissues)
),
counted AS (
    SELECT * FROM every_issue WHERE issue_no = 1 AND counts
),
latest_counted AS (
    SELECT *
    FROM every_issue
    JOIN (SELECT month, max(issue_no) AS issue_no FROM every_issue GROUP BY month)
        USING (month, issue_no)
    WHERE counts
),
coded AS (
    SELECT * REPLACE (coalesce(items, 0) AS items), left(upper_code, 9) AS chemical
    FROM counted
    WHERE bnf_code IS NOT NULL
),
chemical_months AS (
    SELECT chemical, month, year, sum(items)::BIGINT AS items FROM coded GROUP BY ALL
),
monthly_areas AS (
    SELECT practice_code, month, pco_code
    FROM counted
    WHERE pco_code IS NOT NULL
    GROUP BY practice_code, month, pco_code
    QUALIFY rank() OVER (PARTITION BY practice_code, month ORDER BY count(*) DESC, pco_code) = 1
),
people AS (
    SELECT cdid AS year, enpop AS population
    FROM population_estimates
    WHERE cdid NOT IN (2022, 2023)
    UNION ALL VALUES (2022, 56550138), (2023, 56550138)
),
issue_rollups AS (
    SELECT bnf_code, bnf_chapter, bnf_chapter_code, bnf_section_code, bnf_subsection_code, bnf_name,
           sum(items)::BIGINT AS items,
           sum(nic)::DECIMAL(28, 5) AS net_cost,
           sum(actual_cost)::DECIMAL(28, 5) AS actual_cost,
           sum(total_quantity)::DECIMAL(28, 5) AS quantity,
           month, issue_no
    FROM every_issue
    WHERE counts
    GROUP BY ALL
),
monthly AS (
    SELECT * EXCLUDE (issue_no) FROM issue_rollups WHERE issue_no = 1
),
facts AS (
    SELECT monthly.*, year::INT AS year, population FROM monthly JOIN people ON year = year(month)
),
standard_cohorts AS (
    SELECT form || family || 'spending-' || prefix AS cohort, prefix, family, form
    FROM (VALUES ('05'), ('0501'), ('050101'), ('0501013B0'), ('0502')) AS prefixes (prefix),
         (VALUES (''), ('exsa_')) AS families (family),
         (VALUES (''), ('lqd_')) AS forms (form)
    WHERE family = '' OR prefix IN ('05', '0501', '050101')
),
issue_members AS (
    SELECT cohort, every_issue.*
    FROM every_issue
    JOIN standard_cohorts
        ON starts_with(upper_code, prefix)
        AND (family = '' OR left(upper_code, 9) NOT IN ('0501011P0', '0501050B0', '0501050C0'))
        AND (form = '' OR liquid)
    WHERE counts
),
members AS (
    SELECT * FROM issue_members WHERE issue_no = 1
),
issue_series AS (
    SELECT cohort, month AS date, issue_no,
           sum(items)::BIGINT AS items,
           1000 * sum(items)::DOUBLE / population AS items_per_1000
    FROM issue_members JOIN people USING (year)
    GROUP BY cohort, month, issue_no, population
),
standard_series AS (
    SELECT * EXCLUDE (issue_no) FROM issue_series WHERE issue_no = 1
),
list_members AS (
    SELECT cohort, upper_code
    FROM (SELECT DISTINCT upper_code FROM coded)
    JOIN cohort_codes
        ON code_prefix <> ''
        AND starts_with(
            upper_code,
            translate(code_prefix, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        )
    GROUP BY ALL
    HAVING NOT bool_or(is_exclusion)
)
