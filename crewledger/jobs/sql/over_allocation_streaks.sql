-- uses: utilization_person_month
WITH overbooked AS (
    SELECT *,
        date_diff('month', lag(month) OVER (PARTITION BY user_id ORDER BY month), month)
            IS DISTINCT FROM 1 AS begins_streak
    FROM utilization_person_month
    WHERE available_hours > 0 AND booked_hours > available_hours
), streaks AS (
    SELECT *,
        max(month) FILTER (begins_streak) OVER (PARTITION BY user_id ORDER BY month) AS first_month
    FROM overbooked
)
SELECT user_id, first_month, max(month) AS last_month, count(*)::INT AS months,
    sum(booked_hours - available_hours)::DECIMAL(22, 2) AS excess_hours
FROM streaks
GROUP BY user_id, first_month
HAVING count(*) >= 2
