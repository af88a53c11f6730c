-- The title change chosen for each salary row that has one.
-- uses: pay, title_log
SELECT p.row_id, p.employee_key, t.title, t.changed,
    CASE WHEN abs(t.changed - p.d) <= 15 THEN 'window±15d' ELSE 'fallback_before' END AS strategy
FROM pay p
JOIN title_log t ON t.employee_key = p.employee_key AND t.changed - p.d <= 15
WHERE t.title IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY p.row_id
    ORDER BY CASE WHEN p.d - t.changed > 15 THEN 3 WHEN t.changed > p.d THEN 2 ELSE 1 END,
        abs(t.changed - p.d), t.row_id DESC
) = 1
