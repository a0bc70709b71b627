SELECT *
FROM facts
WHERE bnf_section_code = '0501'
  AND upper(left(bnf_code, 9)) NOT IN ('0501011P0', '0501050B0', '0501050C0')
