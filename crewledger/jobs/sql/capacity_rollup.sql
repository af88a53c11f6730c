-- uses: leader_months
SELECT month, ['team', 'region', NULL, 'all'][grouping(region, role) + 1] AS scope, region, role,
    count(*) AS leaders, sum(m.booked_hours)::DECIMAL(22, 2) AS booked_hours,
    coalesce(sum(m.available_hours), 0)::BIGINT AS available_hours,
    100 * sum(m.booked_hours) / nullif(sum(m.available_hours)::BIGINT, 0) AS utilization_pct
FROM leader_months m
GROUP BY month, ROLLUP (region, role)
