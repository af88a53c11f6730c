-- Every pair of a leave record and a leader whom it matches, and how.
-- uses: leaders
SELECT row_id, user_id, bool_or(way = 'name') AS by_name, bool_or(way = 'number') AS by_number
FROM (
    SELECT r.row_id, u.id AS user_id, 'name' AS way
    FROM leave_records r JOIN leaders u USING (full_name)
    WHERE trim(full_name, ' ') <> ''
    UNION ALL
    SELECT r.row_id, u.id, 'number'
    FROM leave_records r JOIN leaders u USING (employee_number)
    WHERE trim(employee_number, ' ') <> ''
)
GROUP BY row_id, user_id
