-- uses: planned_sales
SELECT month, dimension, coalesce(member, 'Unknown') AS member,
    count(DISTINCT engagement_name) AS engagements,
    coalesce(sum(schedule_amount), 0)::DECIMAL(24, 2) AS schedule_amount,
    coalesce(sum(weighted), 0)::DECIMAL(28, 6) AS weighted_amount
FROM (
    SELECT *, 'partner' AS dimension, primary_partner AS member FROM planned_sales
    UNION ALL
    SELECT *, 'region', region FROM planned_sales
)
GROUP BY 1, 2, 3
