-- uses: pay, title_periods
SELECT employee_key, valid_from AS title_change_date, title,
    max(d) FILTER (d <= valid_from) AS previous_salary_date,
    min(d) FILTER (d >= valid_from) AS next_salary_date,
    (next_salary_date - valid_from)::INT AS days_to_next_salary
FROM title_periods LEFT JOIN pay USING (employee_key)
GROUP BY employee_key, valid_from, title
HAVING count(*) FILTER (abs(d - valid_from) <= 15) = 0
