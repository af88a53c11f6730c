-- uses: pay
WITH priced AS (
    SELECT b.*, (
        SELECT if(is_yearly_dollars, salary, NULL) FROM pay p
        WHERE p.employee_key = upper(rtrim(u.employee_number, ' ')) AND d <= b.booking_date
        ORDER BY d DESC, row_id DESC
        LIMIT 1
    ) AS salary
    FROM bookings b LEFT JOIN staff_users u ON id = user_id
    WHERE booking_date IS NOT NULL AND incurred_hours > 0
)
SELECT client, date_trunc('month', booking_date)::DATE AS month,
    coalesce(sum(incurred_hours) FILTER (salary IS NOT NULL), 0)::DECIMAL(22, 2) AS priced_hours,
    coalesce(sum(incurred_hours) FILTER (salary IS NULL), 0)::DECIMAL(22, 2) AS unpriced_hours,
    coalesce(sum(incurred_hours::DOUBLE * salary / 2080), 0) AS cost_usd
FROM priced
GROUP BY 1, 2
