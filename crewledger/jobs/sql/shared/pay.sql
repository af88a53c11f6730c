-- Salary rows with their effective date d and their person keys.
SELECT *,
    coalesce(salary_start_date, start_date) AS d,
    nullif(upper(rtrim(employee_number, ' ')), '') AS employee_key,
    nullif(lower(trim(work_email, ' ')), '') AS email_key,
    upper(rtrim(division, ' ')) = 'CONSULTING' AS is_consulting,
    salary > 0 AND salary_currency = 'USD' AND type = 'Yearly' AS is_yearly_dollars
FROM comp_history
