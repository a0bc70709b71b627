WITH placed AS (
    SELECT practice_code, arg_max(pco_code, month) AS latest
    FROM monthly_areas
    GROUP BY practice_code
),
areas AS (
    SELECT coalesce(latest, pco_code) AS area, month, coalesce(sum(items), 0)::BIGINT AS area_items
    FROM counted LEFT JOIN placed USING (practice_code)
    GROUP BY ALL
),
sums AS (
    SELECT cohort, coalesce(latest, pco_code) AS area, month,
           coalesce(sum(items), 0)::BIGINT AS items
    FROM members LEFT JOIN placed USING (practice_code)
    GROUP BY ALL
)
SELECT cohort, sums.area AS pco_code, sums.month, items, area_items,
       if(area_items > 0, 1000 * items::DOUBLE / area_items, NULL) AS per_1000_items
FROM sums JOIN areas ON sums.area IS NOT DISTINCT FROM areas.area AND sums.month = areas.month
