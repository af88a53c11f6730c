-- Tenths of a day end in an exact half or not at all, so floating point is safe here.
-- uses: leave_months
SELECT month,
    (round_even((10 * coalesce(sum(days_used), 0))::DOUBLE, 0) / 10)::DECIMAL(22, 1)
        AS total_days_used,
    (round_even((10 * coalesce(sum(days_scheduled), 0))::DOUBLE, 0) / 10)::DECIMAL(22, 1)
        AS total_days_scheduled,
    count(DISTINCT full_name) AS unique_employees
FROM leave_months
GROUP BY month
