-- uses: leaders
SELECT id, first_name, last_name, role, discipline, location, email, hire_date
FROM leaders
WHERE id IN (SELECT user_id FROM bookings)
