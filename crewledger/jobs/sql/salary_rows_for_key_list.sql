-- uses: pay, leaders
SELECT row_id, employee_number, d AS comp_effective_date, salary_end_date, job_title,
    salary_currency, salary
FROM pay
WHERE employee_key IN (SELECT upper(rtrim(employee_number, ' ')) FROM leaders)
