SELECT date_trunc('month', updated_at)::DATE AS load_month,
    CASE
        WHEN user_id IS NULL THEN 'missing_user'
        WHEN id IS NULL THEN 'unknown_user'
        WHEN booking_date IS NULL THEN 'missing_date'
        WHEN booking_date > DATE '2026-07-01' THEN 'far_future'
        WHEN b.total_hours IS NULL THEN 'missing_hours'
        WHEN incurred_hours < 0 OR scheduled_hours < 0 OR b.total_hours < 0 THEN 'negative_hours'
        WHEN b.total_hours > 168 THEN 'excessive_hours'
        ELSE 'accepted'
    END AS outcome,
    count(*) AS booking_rows, coalesce(sum(b.total_hours), 0)::DECIMAL(22, 2) AS total_hours
FROM bookings b LEFT JOIN staff_users ON id = user_id
GROUP BY 1, 2
