WITH areas AS (
    SELECT pco_code, month, coalesce(sum(items), 0)::BIGINT AS area_items FROM counted GROUP BY ALL
),
sums AS (
    SELECT cohort, pco_code, month, coalesce(sum(items), 0)::BIGINT AS items
    FROM members
    GROUP BY ALL
)
SELECT sums.*, area_items,
       if(area_items > 0, 1000 * items::DOUBLE / area_items, NULL) AS per_1000_items
FROM sums
JOIN areas ON sums.pco_code IS NOT DISTINCT FROM areas.pco_code AND sums.month = areas.month
