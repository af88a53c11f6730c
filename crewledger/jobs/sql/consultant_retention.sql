-- uses: salary_history_by_title_list
WITH first_rows AS (
    SELECT hire_date, termination_date,
        coalesce(nullif(upper(trim(department, ' ')), ''), 'UNKNOWN') AS department
    FROM salary_history_by_title_list
    WHERE upper(rtrim(employee_number, ' ')) NOT IN ('', 'EMP-000000')
    QUALIFY row_number() OVER (
        PARTITION BY upper(rtrim(employee_number, ' '))
        ORDER BY comp_effective_date NULLS LAST, row_id DESC
    ) = 1
), tenures AS (
    SELECT department, coalesce(termination_date <= DATE '2025-06-30', false) AS has_left,
        (if(has_left, termination_date, DATE '2025-06-30') - hire_date)::INT AS tenure_days
    FROM first_rows
    WHERE hire_date BETWEEN DATE '2016-01-01' AND DATE '2025-06-30'
        AND NOT coalesce(termination_date < hire_date, false)
), exits AS (
    SELECT department, tenure_days,
        (
            SELECT count(*) FROM tenures other
            WHERE other.department = t.department AND other.tenure_days >= t.tenure_days
        ) AS at_risk,
        count(*) AS leavers
    FROM tenures t WHERE has_left GROUP BY 1, 2
)
SELECT *, product(1 - leavers / at_risk) OVER (PARTITION BY department ORDER BY tenure_days)
    AS retained_share
FROM exits
