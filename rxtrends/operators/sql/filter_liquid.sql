SELECT *
FROM facts
WHERE regexp_matches(bnf_name, ' susp |suspension|drop|solution| soln |[0-9].ml')
  AND NOT regexp_matches(bnf_name, ' cap | tab | capsule|tablet')
