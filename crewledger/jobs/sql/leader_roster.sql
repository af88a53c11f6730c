-- uses: leaders
SELECT id, full_name, first_name, last_name,
    coalesce(employee_number, printf('EMP-%06d', id)) AS employee_number,
    'Staff Full Time' AS employee_type, coalesce(location, 'Remote') AS office_location,
    role AS job_title, coalesce(discipline, 'Leadership') AS departments
FROM leaders
