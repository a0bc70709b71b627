SELECT chemical, month, items, liquid_items,
       if(items > 0, liquid_items / items, NULL) AS liquid_item_share,
       if(cost > 0, liquid_cost / cost, NULL) AS liquid_cost_share
FROM (
    SELECT chemical, month, sum(items)::BIGINT AS items,
           coalesce(sum(items) FILTER (liquid), 0)::BIGINT AS liquid_items,
           sum(actual_cost)::DOUBLE AS cost,
           coalesce(sum(actual_cost) FILTER (liquid), 0)::DOUBLE AS liquid_cost
    FROM coded
    GROUP BY chemical, month
)
