WITH pairs (child, parent) AS (
    SELECT cohort, cohort[5:] FROM standard_cohorts WHERE form <> ''
    UNION ALL
    SELECT cohort, cohort[6:] FROM standard_cohorts WHERE form = '' AND family <> ''
    UNION ALL
    VALUES ('spending-0501', 'spending-05'), ('spending-0502', 'spending-05'),
           ('spending-050101', 'spending-0501'), ('spending-0501013B0', 'spending-050101')
),
sums AS (SELECT cohort, month, sum(items)::BIGINT AS items FROM members GROUP BY ALL)
SELECT child, parent, above.month,
       coalesce(below.items, 0) AS child_items, coalesce(above.items, 0) AS parent_items,
       child_items <= parent_items AS holds
FROM pairs
JOIN sums AS above ON above.cohort = parent
LEFT JOIN sums AS below ON below.cohort = child AND below.month = above.month
