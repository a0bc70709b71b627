WITH trends AS (
    SELECT centre.chemical, centre.month, centre.items,
           if(count(*) = 13,
              sum(near.items * if(abs(date_diff('month', centre.month, near.month)) = 6, 1, 2))
                  / 24,
              NULL) AS trend
    FROM chemical_months AS centre
    JOIN chemical_months AS near
        ON near.chemical = centre.chemical
        AND abs(date_diff('month', centre.month, near.month)) <= 6
    GROUP BY centre.chemical, centre.month, centre.items
)
SELECT *,
       avg(if(trend > 0, items / trend, NULL)) OVER (PARTITION BY chemical, month(month))
           AS seasonal_index,
       if(seasonal_index > 0, items / seasonal_index, NULL) AS adjusted_items
FROM trends
