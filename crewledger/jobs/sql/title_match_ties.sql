-- uses: chosen_title, title_log
SELECT *, count(*) OVER (PARTITION BY row_id) AS tied_titles
FROM (
    SELECT DISTINCT c.row_id, t.title, changed AS title_change_date_used
    FROM chosen_title c JOIN title_log t USING (employee_key, changed)
    WHERE t.title IS NOT NULL
)
