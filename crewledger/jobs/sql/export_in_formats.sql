SELECT unnest(['csv', 'json', 'parquet']) AS file_format, *
FROM (
    SELECT date_trunc('month', booking_date)::DATE AS month,
        coalesce(nullif(client, ''), 'Unknown') AS client,
        coalesce(nullif(phase_name, ''), 'Unknown') AS phase_name,
        count(*) AS booking_rows, coalesce(sum(total_hours), 0)::DECIMAL(22, 2) AS booked_hours
    FROM bookings
    WHERE booking_date IS NOT NULL
    GROUP BY 1, 2, 3
)
