SELECT user_id, date_trunc('month', booking_date)::DATE AS month, count(*) AS booking_rows,
    coalesce(sum(total_hours), 0)::DECIMAL(22, 2) AS booked_hours,
    coalesce(sum(incurred_hours), 0)::DECIMAL(22, 2) AS incurred_hours,
    coalesce(sum(scheduled_hours), 0)::DECIMAL(22, 2) AS scheduled_hours
FROM bookings
WHERE user_id IS NOT NULL AND booking_date IS NOT NULL
GROUP BY 1, 2
