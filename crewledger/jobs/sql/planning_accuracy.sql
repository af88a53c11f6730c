-- uses: leaders, booked_person_month
SELECT role, month, count(*) AS users,
    sum(b.scheduled_hours)::DECIMAL(22, 2) AS scheduled_hours,
    sum(b.incurred_hours)::DECIMAL(22, 2) AS incurred_hours,
    sum(abs(b.scheduled_hours - b.incurred_hours))::DECIMAL(22, 2) AS absolute_error_hours,
    CASE WHEN sum(b.incurred_hours) > 0
        THEN 100 * absolute_error_hours / sum(b.incurred_hours)
    END AS error_pct
FROM booked_person_month b JOIN leaders ON id = user_id
WHERE month < DATE '2025-07-01'
GROUP BY role, month
