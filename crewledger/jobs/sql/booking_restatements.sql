WITH versions AS (
    SELECT DISTINCT booking_id, updated_at, user_id, total_hours,
        date_trunc('month', booking_date)::DATE AS month, month + INTERVAL 1 MONTH AS closes
    FROM bookings
), judged AS (
    SELECT v.user_id, v.month, v.total_hours,
        v.updated_at = max(other.updated_at) AS is_current,
        v.updated_at = max(other.updated_at) FILTER (other.updated_at < v.closes) AS was_reported,
        min(other.updated_at) >= v.closes AS is_late
    FROM versions v JOIN versions other USING (booking_id)
    WHERE v.user_id IS NOT NULL AND v.month < DATE '2025-07-01'
    GROUP BY booking_id, v.updated_at, v.user_id, v.month, v.closes, v.total_hours
)
SELECT user_id, month,
    coalesce(sum(total_hours) FILTER (was_reported), 0)::DECIMAL(22, 2) AS reported_hours,
    coalesce(sum(total_hours) FILTER (is_current), 0)::DECIMAL(22, 2) AS current_hours,
    coalesce(sum(total_hours) FILTER (is_current AND is_late), 0)::DECIMAL(22, 2) AS late_hours,
    (current_hours - reported_hours - late_hours)::DECIMAL(22, 2) AS corrected_hours
FROM judged
GROUP BY user_id, month
