SELECT month, 'EPD_' || strftime(month, '%Y%m') AS month_key, practice_code,
       bnf_code, bnf_chapter, bnf_chapter_code, bnf_section_code, bnf_subsection_code, bnf_name,
       items, nic AS net_cost, actual_cost, total_quantity AS quantity
FROM counted
