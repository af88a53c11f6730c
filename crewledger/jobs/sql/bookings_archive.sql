SELECT if(booking_date < DATE '2024-07-01', 'archive', 'current') AS store,
    date_trunc('month', booking_date)::DATE AS month, count(*) AS booking_rows,
    count(DISTINCT user_id) AS users, coalesce(sum(total_hours), 0)::DECIMAL(22, 2) AS booked_hours
FROM bookings
GROUP BY 1, 2
