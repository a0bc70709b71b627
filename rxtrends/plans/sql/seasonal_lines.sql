WITH titles (prefix, name) AS (
    VALUES ('05', '5: Infections'),
           ('0501', '5.1: Antibacterial drugs'),
           ('050101', '5.1.1: Penicillins'),
           ('0501013B0', 'Amoxicillin (0501013B0)'),
           ('0502', '5.2: Antifungal drugs')
)
SELECT cohort, year(date)::INT AS year, month(date)::INT AS month_num,
       strftime(date, '%b') AS months, items_per_1000,
       year(date) NOT IN (2020, 2021) AS visible,
       name
           || if(family = '', '',
                 ' (Excl Strep A: Phenoxymethylpenicillin, Clarithromycin, Erythromycin)')
           || if(form = '', '', ' Only liquid.') AS title,
       if(family || form = '',
          'https://openprescribing.net/' || if(length(prefix) = 9, 'chemical/', 'bnf/')
              || prefix || '/',
          '') AS url,
       'bnf_code LIKE ''' || left(prefix, 7) || '%'''
           || if(length(prefix) <= 7, '', ' AND bnf_code RLIKE ''(?i)^' || prefix || '''')
           || if(family = '', '',
                 ' AND bnf_code NOT RLIKE ''(?i)^(0501011P0|0501050B0|0501050C0)''')
           || if(form = '', '',
                 ' AND bnf_name RLIKE ''(?d) susp |suspension|drop|solution| soln |[0-9].ml'''
                 || ' AND bnf_name NOT RLIKE '' cap | tab | capsule|tablet''') AS filter_text
FROM standard_series JOIN standard_cohorts USING (cohort) JOIN titles USING (prefix)
