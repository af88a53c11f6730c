-- uses: pay, title_log
SELECT row_id, employee_key, d AS comp_effective_date, salary,
    lag(salary) OVER career AS previous_salary,
    (d - lag(d) OVER career)::INT AS days_since_previous,
    CASE
        WHEN salary > 0 AND previous_salary > 0
            AND salary_currency = lag(salary_currency) OVER career AND type = lag(type) OVER career
        THEN 100 * (salary - previous_salary) / previous_salary
    END AS raise_pct,
    EXISTS (
        SELECT 1 FROM title_log t
        WHERE t.employee_key = p.employee_key AND title IS NOT NULL AND abs(changed - d) <= 15
    ) AS with_title_change
FROM pay p
WHERE employee_key IS NOT NULL AND d IS NOT NULL
WINDOW career AS (PARTITION BY employee_key ORDER BY d, row_id)
