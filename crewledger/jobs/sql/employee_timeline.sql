-- uses: pay, title_log
WITH edges AS (
    SELECT employee_key, d AS edge FROM pay
    UNION SELECT employee_key, nullif(salary_end_date, DATE '9999-12-31') + 1 FROM pay
    UNION SELECT employee_key, changed FROM title_log
), paid AS (
    SELECT e.*, p.row_id AS comp_row_id, salary, salary_currency
    FROM edges e
    LEFT JOIN pay p ON p.employee_key = e.employee_key
        AND edge BETWEEN d AND coalesce(salary_end_date, DATE '9999-12-31')
    WHERE edge IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY e.employee_key, edge ORDER BY d DESC, p.row_id DESC) = 1
), titled AS (
    SELECT p.*, t.row_id AS title_row_id, title, [comp_row_id, t.row_id] AS in_force
    FROM paid p
    LEFT JOIN title_log t ON t.employee_key = p.employee_key AND changed <= edge
        AND title IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY p.employee_key, edge ORDER BY changed DESC, t.row_id DESC
    ) = 1
), changes AS (
    SELECT * FROM titled
    QUALIFY in_force IS DISTINCT FROM lag(in_force) OVER (PARTITION BY employee_key ORDER BY edge)
)
SELECT employee_key, edge AS valid_from,
    lead(edge) OVER (PARTITION BY employee_key ORDER BY edge) - 1 AS valid_to,
    comp_row_id, salary, salary_currency, title_row_id, title
FROM changes
QUALIFY comp_row_id IS NOT NULL
