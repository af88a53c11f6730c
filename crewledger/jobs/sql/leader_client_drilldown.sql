-- uses: leaders
SELECT *, 100 * booked_hours / sum(booked_hours) OVER (PARTITION BY user_id, month) AS share_pct,
    (rank() OVER (PARTITION BY user_id, month ORDER BY booked_hours DESC))::INT AS client_rank
FROM (
    SELECT user_id, date_trunc('month', booking_date)::DATE AS month,
        coalesce(client, 'Unknown') AS client, sum(total_hours)::DECIMAL(22, 2) AS booked_hours,
        count(DISTINCT project_code) AS projects
    FROM bookings JOIN leaders ON id = user_id
    WHERE total_hours > 0 AND booking_date BETWEEN DATE '2025-07-01' AND DATE '2025-10-31'
    GROUP BY 1, 2, 3
)
