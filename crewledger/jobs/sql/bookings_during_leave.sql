-- uses: taken_leave, leave_matches
WITH booked AS (
    SELECT user_id, booking_date, sum(total_hours)::DECIMAL(22, 2) AS booked_hours
    FROM bookings WHERE total_hours > 0 GROUP BY ALL
)
SELECT user_id, booking_date, booked_hours, count(*) AS leave_rows
FROM booked JOIN leave_matches USING (user_id) JOIN taken_leave USING (row_id)
WHERE booking_date BETWEEN first_day AND final_day
GROUP BY ALL
