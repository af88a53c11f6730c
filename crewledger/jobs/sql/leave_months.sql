-- uses: leaders_leave, planning_months
SELECT row_id, month, full_name, first_name, last_name, employee_number, type AS vacation_type,
    vacation_category, used AS days_used, scheduled AS days_scheduled, first_day AS start_date,
    final_day AS end_date, job_title, office_location
FROM leaders_leave JOIN planning_months ON first_day <= last_day(month) AND final_day >= month
