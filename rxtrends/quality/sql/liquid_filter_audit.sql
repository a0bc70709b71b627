SELECT bnf_name, items,
       CASE WHEN regexp_matches(bnf_name, wet) AND regexp_matches(bnf_name, dry) THEN 'vetoed'
            WHEN regexp_matches(bnf_name, wet) THEN 'liquid'
            WHEN regexp_matches(bnf_name, dry) THEN 'solid'
            ELSE 'unmatched' END AS verdict,
       regexp_matches(lowered, wet) AND NOT regexp_matches(lowered, dry) AS liquid_ignoring_case,
       (regexp_matches(bnf_name, wet) OR regexp_matches(bnf_name, '[0-9]ml'))
           AND NOT regexp_matches(bnf_name, dry) AS liquid_with_short_ml
FROM (
    SELECT bnf_name, coalesce(sum(items), 0)::BIGINT AS items,
           translate(bnf_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS lowered,
           ' susp |suspension|drop|solution| soln |[0-9].ml' AS wet,
           ' cap | tab | capsule|tablet' AS dry
    FROM counted
    WHERE bnf_name IS NOT NULL
    GROUP BY bnf_name
)
