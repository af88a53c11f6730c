-- uses: leaders
SELECT (row_number() OVER (ORDER BY full_name))::INT AS position, full_name, count(*) AS records,
    count(*) OVER () AS matched_names
FROM leave_records
WHERE full_name IS NOT NULL AND (
    full_name IN (SELECT full_name FROM leaders WHERE trim(full_name, ' ') <> '')
    OR employee_number IN (
        SELECT employee_number FROM leaders WHERE trim(employee_number, ' ') <> ''
    )
)
GROUP BY full_name
QUALIFY position <= 10
