SELECT * FROM facts WHERE bnf_section_code = '0501'
