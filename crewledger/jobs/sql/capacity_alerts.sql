-- uses: leader_months, taken_leave, planned_sales
SELECT 'over_allocation' AS alert_type, id AS user_id, NULL::VARCHAR AS subject,
    month AS alert_date, (booked_hours - available_hours)::DECIMAL(28, 6) AS amount
FROM leader_months
WHERE available_hours > 0 AND booked_hours > available_hours
UNION ALL
SELECT 'upcoming_leave', NULL, full_name, first_day,
    sum(coalesce(used, 0) + coalesce(scheduled, 0))::DECIMAL(28, 6)
FROM taken_leave
WHERE first_day BETWEEN DATE '2025-07-01' AND DATE '2025-07-15'
    AND full_name IN (SELECT full_name FROM leaders)
GROUP BY full_name, first_day
UNION ALL
SELECT 'high_value_opportunity', NULL, engagement_name, min(schedule_month),
    sum(weighted)::DECIMAL(28, 6)
FROM planned_sales
WHERE is_open AND engagement_name IS NOT NULL
GROUP BY engagement_name
HAVING sum(weighted) >= 150000
