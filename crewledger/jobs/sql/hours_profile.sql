-- uses: leaders
WITH theirs AS (SELECT * FROM bookings WHERE user_id IN (SELECT id FROM leaders))
SELECT 'incurred_hours' AS column_name, count(incurred_hours) AS non_null_count,
    coalesce(sum(incurred_hours), 0)::DECIMAL(22, 2) AS total
FROM theirs
UNION ALL
SELECT 'scheduled_hours', count(scheduled_hours), coalesce(sum(scheduled_hours), 0)::DECIMAL(22, 2)
FROM theirs
UNION ALL
SELECT 'total_hours', count(total_hours), coalesce(sum(total_hours), 0)::DECIMAL(22, 2)
FROM theirs
