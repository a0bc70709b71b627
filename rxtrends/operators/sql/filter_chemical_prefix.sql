SELECT * FROM facts WHERE bnf_code ILIKE '0501013B0%'
