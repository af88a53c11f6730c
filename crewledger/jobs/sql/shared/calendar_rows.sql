-- Both calendars under the same column names.
SELECT 'US' AS region, month, start_date, end_date, net_working_hours, column_9 AS working_days,
    [holiday_1, holiday_2, holiday_3, holiday_4] AS holidays,
    try_strptime(first_closure_day, '%m-%d-%Y')::DATE AS closure, billable_days, total_closures
FROM work_hours_us
UNION ALL
SELECT 'UAE', month, start_date, end_date, net_working_hours, working_days,
    [holiday_1, holiday_2, holiday_3, holiday_4, holiday_5],
    ifnull(try_strptime(first_closure_day, '%m-%d-%Y'), try_strptime(column_11, '%m-%d-%Y'))::DATE,
    billable_days, total_closures
FROM work_hours_uae
