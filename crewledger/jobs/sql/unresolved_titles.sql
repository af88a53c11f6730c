-- uses: diagnosed_pay, chosen_title, title_log
SELECT row_id, employee_number, job_title, d AS comp_effective_date,
    (SELECT count(*) FROM title_log t WHERE t.employee_key = p.employee_key) AS title_rows,
    (
        SELECT min(changed) FROM title_log t
        WHERE t.employee_key = p.employee_key AND title IS NOT NULL
    ) AS first_title_date,
    (
        SELECT min(changed) - p.d FROM title_log t
        WHERE t.employee_key = p.employee_key AND title IS NOT NULL
    )::INT AS days_to_first_title
FROM diagnosed_pay p
WHERE row_id NOT IN (SELECT row_id FROM chosen_title)
