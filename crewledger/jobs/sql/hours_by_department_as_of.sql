-- uses: stays
WITH placed AS (
    SELECT b.*, (
        SELECT org_unit FROM stays s
        WHERE s.email_key = lower(trim(u.email, ' ')) AND org_kind = 'department'
            AND b.booking_date BETWEEN first_day AND coalesce(final_day, DATE '9999-12-31')
        ORDER BY first_day DESC, row_id DESC
        LIMIT 1
    ) AS unit
    FROM bookings b LEFT JOIN staff_users u ON id = user_id
    WHERE booking_date IS NOT NULL
)
SELECT date_trunc('month', booking_date)::DATE AS month,
    coalesce(nullif(upper(trim(unit, ' ')), ''), 'UNKNOWN') AS department,
    count(*) AS booking_rows, count(DISTINCT user_id) AS users,
    coalesce(sum(total_hours), 0)::DECIMAL(22, 2) AS booked_hours
FROM placed
GROUP BY 1, 2
