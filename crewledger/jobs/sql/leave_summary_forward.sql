-- uses: leave_months
SELECT full_name, month,
    coalesce(sum(days_used), 0)::DECIMAL(22, 2) AS days_used,
    coalesce(sum(days_scheduled), 0)::DECIMAL(22, 2) AS days_scheduled,
    string_agg(vacation_category, ', ' ORDER BY row_id) FILTER (is_first) AS vacation_category,
    any_value(first_name ORDER BY row_id) AS first_name,
    any_value(last_name ORDER BY row_id) AS last_name,
    any_value(employee_number ORDER BY row_id) AS employee_number
FROM (
    SELECT *,
        row_id = min(row_id) OVER (PARTITION BY full_name, month, vacation_category) AS is_first
    FROM leave_months
)
WHERE full_name IS NOT NULL
GROUP BY full_name, month
