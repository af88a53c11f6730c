-- uses: pay
SELECT row_id, rule
FROM (
    SELECT row_id,
        employee_key IS NULL AS missing_number,
        email_key IS NULL AS missing_email,
        d IS NULL AS undated,
        salary_start_date < start_date AS starts_before_hire,
        salary_end_date < d AS reversed_period,
        salary IS NULL OR salary <= 0 AS bad_salary,
        coalesce(trim(salary_currency, ' '), '') = '' AS missing_currency,
        EXISTS (
            SELECT 1 FROM pay later
            WHERE later.employee_key = p.employee_key AND later.d = p.d AND later.row_id > p.row_id
        ) AS superseded
    FROM pay p
) UNPIVOT (fails FOR rule IN (
    missing_number, missing_email, undated, starts_before_hire, reversed_period, bad_salary,
    missing_currency, superseded
))
WHERE fails
