-- uses: leaders_leave
SELECT row_id, full_name, first_name, last_name, employee_number, job_title, office_location, type,
    vacation_category, first_day AS start_date, departure AS departure_date, units, used, scheduled
FROM leaders_leave
