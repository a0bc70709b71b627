WITH seasons AS (
    SELECT chemical, year - (month(month) < 7)::INT AS season_year,
           count(*)::INT AS months_seen, sum(items)::BIGINT AS items,
           first(month ORDER BY items DESC, month) AS peak_month, max(items) AS peak_items
    FROM chemical_months
    GROUP BY ALL
)
SELECT later.*, if(later.items > 0, later.peak_items / later.items, NULL) AS peak_share,
       (date_diff('month', earlier.peak_month, later.peak_month) - 12)::INT AS peak_shift_months
FROM seasons AS later
LEFT JOIN seasons AS earlier
    ON earlier.chemical = later.chemical AND earlier.season_year = later.season_year - 1
