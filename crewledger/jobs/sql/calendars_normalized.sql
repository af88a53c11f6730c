-- uses: calendar_rows
SELECT region, month, net_working_hours, working_days,
    list_sort(list_distinct(holidays)) AS holidays, closure AS first_closure_day,
    billable_days, total_closures
FROM calendar_rows
