-- uses: pay, title_log
WITH pairs AS (
    SELECT p.row_id, t.row_id AS title_row_id, t.title, t.changed, (t.changed - p.d)::INT AS gap
    FROM pay p JOIN title_log t USING (employee_key)
), earlier AS (
    SELECT * FROM pairs WHERE gap <= 0
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY gap DESC, title_row_id DESC) = 1
), later AS (
    SELECT * FROM pairs WHERE gap >= 0
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY gap, title_row_id DESC) = 1
)
SELECT row_id, d AS comp_effective_date,
    earlier.changed AS prior_date, earlier.title AS prior_title, -earlier.gap AS days_from_prior,
    later.changed AS next_date, later.title AS next_title, later.gap AS days_to_next
FROM pay LEFT JOIN earlier USING (row_id) LEFT JOIN later USING (row_id)
