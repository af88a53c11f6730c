-- Leave that was used or scheduled, with its dates and category.
SELECT *,
    if(length(start_date) = 10, try_strptime(start_date, ['%Y-%m-%d', '%m/%d/%Y'])::DATE, NULL)
        AS first_day,
    if(
        length(departure_date) = 10,
        try_strptime(departure_date, ['%Y-%m-%d', '%m/%d/%Y'])::DATE,
        NULL
    ) AS departure,
    coalesce(departure, first_day) AS final_day,
    CASE
        WHEN type IN ('Vacation', 'UAE Vacation', 'Work From Anywhere') THEN 'Vacation'
        WHEN type IN ('Sick', 'UAE Sick Time') THEN 'Sick Leave'
        WHEN type IN ('Parental Leave (UAE)', 'Prenatal Leave') THEN 'Parental Leave'
        WHEN type IN ('Family Caregiver Leave', 'Family Caregiver Leave (UAE)', 'Bereavement')
            THEN 'Family Leave'
        ELSE 'Other'
    END AS vacation_category
FROM leave_records
WHERE used > 0 OR scheduled > 0
