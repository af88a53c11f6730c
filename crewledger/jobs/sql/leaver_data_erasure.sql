WITH raw (table_name, id, number, email) AS (
    SELECT 'staff_users', id, employee_number, email FROM staff_users
    UNION ALL SELECT 'account_status', user_id, NULL, NULL FROM account_status
    UNION ALL SELECT 'bookings', user_id, NULL, NULL FROM bookings
    UNION ALL SELECT 'comp_history', NULL, employee_number, work_email FROM comp_history
    UNION ALL SELECT 'title_history', NULL, employee_number, NULL FROM title_history
    UNION ALL SELECT 'org_assignments', NULL, NULL, email FROM org_assignments
    UNION ALL SELECT 'org_snapshot', NULL, NULL, work_email FROM org_snapshot
    UNION ALL SELECT 'leave_records', NULL, employee_number, NULL FROM leave_records
    UNION ALL SELECT 'leave_additions', NULL, employee_number, NULL FROM leave_additions
), cleaned AS (
    SELECT table_name, id,
        nullif(nullif(lower(trim(number, ' ' || chr(9))), ''), 'emp-000000') AS number,
        nullif(nullif(lower(trim(email, ' ' || chr(9))), ''), 'emp-000000') AS email
    FROM raw
), users AS (
    SELECT id, number, email, coalesce(termination_date < DATE '2024-07-01', FALSE) AS has_left
    FROM cleaned LEFT JOIN account_status ON user_id = id
    WHERE table_name = 'staff_users'
), judged AS (
    SELECT table_name,
        EXISTS (FROM users u WHERE has_left AND u.id = r.id) AS by_id,
        EXISTS (FROM users u WHERE has_left AND (u.number = r.number OR u.email = r.email)) AS hit,
        EXISTS (
            FROM users u
            WHERE NOT has_left AND (u.id = r.id OR u.number = r.number OR u.email = r.email)
        ) AS shared
    FROM cleaned r
)
SELECT table_name, count(by_id) AS original_rows,
    count(*) FILTER (by_id OR (hit AND NOT shared)) AS erased_rows,
    original_rows - erased_rows AS kept_rows,
    count(*) FILTER (NOT by_id AND hit AND shared) AS disputed_rows
FROM unnest([
    'staff_users', 'account_status', 'bookings', 'comp_history', 'title_history',
    'org_assignments', 'org_snapshot', 'leave_records', 'leave_additions'
]) names (table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
