-- uses: title_log
SELECT employee_key, count(*) AS title_rows, max(termination_date) AS termination_date,
    max(preferred_first_name) AS preferred_first_name
FROM title_log
GROUP BY employee_key
