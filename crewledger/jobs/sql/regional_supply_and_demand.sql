-- uses: leader_months, planned_sales, planning_months
WITH cells AS (
    SELECT unnest(['US', 'UAE', 'Europe']) AS region, month FROM planning_months
), balances AS (
    SELECT id, month, available_hours - booked_hours AS balance,
        if(location IN ('London', 'Zürich'), 'Europe', region) AS region
    FROM leader_months
)
SELECT c.region, c.month, count(id) AS leaders,
    coalesce(sum(balance) FILTER (balance > 0), 0)::DECIMAL(22, 2) AS free_hours,
    coalesce(-sum(balance) FILTER (balance < 0), 0)::DECIMAL(22, 2) AS overbooked_hours,
    (
        SELECT coalesce(sum(weighted), 0) FROM planned_sales s
        WHERE is_open AND s.month = c.month AND lower(trim(s.region, ' ')) = lower(c.region)
    )::DECIMAL(28, 6) AS open_weighted_amount
FROM cells c LEFT JOIN balances b ON b.region = c.region AND b.month = c.month
GROUP BY c.region, c.month
