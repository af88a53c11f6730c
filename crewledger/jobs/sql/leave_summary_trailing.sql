-- uses: leaders_leave
WITH months AS (
    SELECT (date_trunc('month', (SELECT max(first_day) FROM leaders_leave))
        - to_months(back::INT))::DATE AS month
    FROM range(4) AS steps (back)
), spread AS (
    SELECT *,
        row_id = min(row_id) OVER (PARTITION BY full_name, month, vacation_category) AS is_first
    FROM leaders_leave JOIN months ON first_day <= last_day(month) AND final_day >= month
)
SELECT full_name, month,
    coalesce(sum(used), 0)::DECIMAL(22, 2) AS days_used,
    coalesce(sum(scheduled), 0)::DECIMAL(22, 2) AS days_scheduled,
    string_agg(vacation_category, ', ' ORDER BY row_id) FILTER (is_first) AS vacation_category,
    any_value(first_name ORDER BY row_id) AS first_name,
    any_value(last_name ORDER BY row_id) AS last_name,
    any_value(employee_number ORDER BY row_id) AS employee_number
FROM spread
WHERE full_name IS NOT NULL
GROUP BY full_name, month
