WITH RECURSIVE pairs AS (
    SELECT DISTINCT
        'number:' || nullif(nullif(upper(rtrim(employee_number, ' ')), ''), 'EMP-000000') AS a,
        'email:' || nullif(lower(trim(email, ' ' || chr(9))), '') AS b
    FROM (
        SELECT employee_number, work_email AS email FROM comp_history
        UNION ALL SELECT employee_number, email FROM staff_users
    )
), links AS (
    SELECT a, b FROM pairs UNION SELECT b, a FROM pairs
), reachable AS (
    SELECT a AS identifier, a AS other FROM links WHERE a IS NOT NULL
    UNION
    SELECT identifier, b FROM reachable JOIN links ON a = other WHERE b IS NOT NULL
)
SELECT identifier, min(other) AS person_key,
    count(*) FILTER (other LIKE 'number:%') AS cluster_numbers,
    count(*) FILTER (other LIKE 'email:%') AS cluster_emails
FROM reachable
GROUP BY identifier
