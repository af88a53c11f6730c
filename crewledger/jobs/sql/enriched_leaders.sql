-- uses: leaders, current_units
SELECT id, first_name, last_name, cleaned AS email, employee_number, role, discipline, hire_date,
    org_department, org_division, org_office_location
FROM (SELECT *, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS cleaned FROM leaders)
LEFT JOIN current_units c ON c.email = cleaned
