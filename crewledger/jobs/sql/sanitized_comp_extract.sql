SELECT * EXCLUDE (work_email, first_name, last_name, salary_notes, office_location)
FROM comp_history
WHERE lower(division) = 'consulting' AND start_date >= DATE '2017-01-01'
