WITH established AS (SELECT chemical FROM chemical_months GROUP BY ALL HAVING count(*) >= 60),
filled AS (
    SELECT chemical, month, coalesce(items, 0) AS items
    FROM (SELECT * FROM established, (SELECT DISTINCT month FROM coded))
    LEFT JOIN chemical_months USING (chemical, month)
),
lagged AS (SELECT *, unnest([0, 1, 2, 3]) AS lag_months FROM filled)
SELECT a.chemical AS leader, b.chemical AS follower, lag_months, count(*)::INT AS month_pairs,
       if(min(a.items) < max(a.items) AND min(b.items) < max(b.items), corr(a.items, b.items), NULL)
           AS correlation
FROM lagged AS a
JOIN filled AS b ON b.month = a.month + to_months(lag_months) AND a.chemical <> b.chemical
GROUP BY ALL
