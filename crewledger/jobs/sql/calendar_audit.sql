-- uses: calendar_rows
SELECT region, month, net_working_hours AS stated_hours,
    9 * len(list_filter(
        generate_series(month, last_day(month), INTERVAL 1 DAY),
        lambda moment: isodow(moment) <= 5
            AND NOT list_contains(list_distinct(holidays), moment::DATE)
            AND (closure IS NULL OR moment < closure)
    ))::INT AS computed_hours,
    stated_hours IS DISTINCT FROM computed_hours AS hours_differ,
    coalesce(9 * working_days <> stated_hours, FALSE) AS days_differ,
    start_date IS DISTINCT FROM month OR end_date IS DISTINCT FROM last_day(month) AS bounds_differ
FROM calendar_rows
