WITH amounts AS (
    SELECT month, counts, year IN (SELECT year FROM people) AS has_population,
           unnest(['items', 'net_cost', 'actual_cost', 'quantity']) AS measure,
           unnest([items::DECIMAL(28, 5), nic, actual_cost, total_quantity]) AS amount
    FROM every_issue
    WHERE issue_no = 1
),
sums AS (
    SELECT month, measure,
           sum(amount) AS raw_total,
           sum(amount) FILTER (NOT counts) AS excluded_total,
           sum(amount) FILTER (counts) AS rolled_up_total,
           sum(amount) FILTER (counts AND NOT has_population) AS no_population_total,
           sum(amount) FILTER (counts AND has_population) AS fact_total
    FROM amounts
    GROUP BY ALL
)
SELECT month, measure, coalesce(COLUMNS('_total$'), 0)::DECIMAL(28, 5) FROM sums
