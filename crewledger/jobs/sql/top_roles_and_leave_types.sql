SELECT field,
    (row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value))::INT AS position,
    value, count(*) AS row_count
FROM (
    SELECT 'role' AS field, role AS value FROM staff_users
    UNION ALL SELECT 'leave_type', type FROM leave_records
)
WHERE value IS NOT NULL
GROUP BY field, value
QUALIFY position <= if(field = 'role', 20, 10)
