SELECT 'comp_history' AS sheet,
    'employee_number; first_name; last_name; salary_notes; work_email' AS removed_columns,
    count(*) AS original_rows,
    count(*) FILTER (
        lower(coalesce(division, '')) NOT IN ('mlt', 'internal partners')
        AND start_date >= DATE '2017-01-01'
    ) AS kept_rows
FROM comp_history
UNION ALL
SELECT 'title_history', 'employee_number; preferred_first_name', count(*), count(*)
FROM title_history
UNION ALL
SELECT 'org_assignments', 'email', count(*), count(*) FROM org_assignments
UNION ALL
SELECT 'org_snapshot', 'work_email', count(*),
    count(*) FILTER (lower(coalesce(division, '')) NOT IN ('mlt', 'internal partners'))
FROM org_snapshot
UNION ALL
SELECT 'staff_users', 'email; employee_number; first_name; last_name', count(*),
    count(*) FILTER (lower(coalesce(division, '')) NOT IN ('mlt', 'internal partners'))
FROM staff_users
