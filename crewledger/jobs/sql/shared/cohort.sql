-- The salary history before any band is looked up.
-- uses: pay, chosen_title, org_units_as_of, employee_title_facts, cutoffs
WITH claimed AS (
    SELECT *, bool_or(is_consulting) OVER (PARTITION BY email_key, d) AS is_claimed,
        upper(trim(user_status, ' ')) = 'INACTIVE EMPLOYEE' AS has_left
    FROM pay
), resolved AS (
    SELECT p.row_id, p.salary_currency,
        coalesce(t.title, p.job_title) AS job_title,
        t.changed AS title_change_date_used,
        if(p.d < DATE '2016-01-01', DATE '2016-01-01', p.d) AS comp_effective_date,
        u.office_location, u.office_location_start_date,
        coalesce(u.office_location_end_date, if(has_left, f.termination_date, NULL))
            AS office_location_end_date,
        u.department, u.department_start_date,
        coalesce(u.department_end_date, if(has_left, f.termination_date, NULL))
            AS department_end_date,
        if(is_claimed, u.division, NULL) AS division,
        if(is_claimed, u.division_start_date, NULL) AS division_start_date,
        coalesce(if(is_claimed, u.division_end_date, NULL), if(has_left, f.termination_date, NULL))
            AS division_end_date,
        p.salary_notes, p.start_date AS hire_date, p.employee_number, p.level,
        CASE
            WHEN c.cutoff_date IS NULL OR p.salary_end_date < c.cutoff_date THEN p.salary_end_date
            ELSE c.cutoff_date - 1
        END AS salary_end_date,
        p.step, p.salary_start_date, p.user_status, p.last_name, p.salary, p.type,
        p.employee_type, p.first_name, f.preferred_first_name, f.termination_date,
        p.division AS own_division, p.d, c.cutoff_date
    FROM claimed p
    JOIN org_units_as_of u ON u.row_id = p.row_id
    LEFT JOIN chosen_title t ON t.row_id = p.row_id
    LEFT JOIN employee_title_facts f ON f.employee_key = p.employee_key
    LEFT JOIN cutoffs c ON c.email_key = p.email_key
)
SELECT * EXCLUDE (d, cutoff_date)
FROM resolved
WHERE CASE
        WHEN cutoff_date IS NOT NULL THEN d < cutoff_date
        ELSE coalesce(division, own_division) ILIKE '%consult%' OR department ILIKE '%consult%'
    END
    AND (salary_end_date IS NULL OR salary_end_date >= DATE '2016-01-01')
    AND (termination_date IS NULL OR termination_date >= DATE '2016-01-01')
