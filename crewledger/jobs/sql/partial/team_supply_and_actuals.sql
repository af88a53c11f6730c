-- uses: leaders, leave_prorated, booked_person_month
WITH months AS (
    SELECT as_of, (as_of + to_months(unnest(range(4))::INT))::DATE AS month
    FROM unnest([DATE '2024-11-01', DATE '2025-03-01', DATE '2025-07-01']) dates (as_of)
), hours AS (
    SELECT 'US' AS area, month, net_working_hours FROM work_hours_us
    UNION ALL SELECT 'UAE', month, net_working_hours FROM work_hours_uae
    UNION ALL SELECT 'Europe', month, net_working_hours FROM work_hours_europe
), planned AS (
    SELECT as_of, month, id, role, full_name,
        CASE
            WHEN lower(trim(account_type, ' ')) = 'placeholder' THEN 'Unassigned'
            WHEN location IN ('London', 'Zürich') THEN 'Europe'
            ELSE region
        END AS area,
        area <> 'Unassigned' AND coalesce(hire_date, month) <= month
            AND coalesce(termination_date, month) >= month AS on_staff
    FROM leaders LEFT JOIN account_status ON user_id = id, months
), away AS (
    SELECT as_of, month, p.full_name, sum(coalesce(days_used, 0) + coalesce(days_scheduled, 0)) AS n
    FROM leave_prorated p JOIN leave_records USING (row_id) JOIN months USING (month)
    WHERE batch_last_run < as_of
    GROUP BY ALL
)
SELECT as_of, month, role, area AS region, count(*) FILTER (on_staff) AS people,
    sum(if(on_staff, ifnull(net_working_hours, 0) - if(area = 'Europe', 8, 9) * ifnull(n, 0), 0))
        AS supply_hours,
    if(month < DATE '2025-07-01', coalesce(sum(booked_hours), 0), NULL)::DECIMAL(22, 2)
        AS actual_hours,
    CASE
        WHEN actual_hours > supply_hours THEN 'short'
        WHEN actual_hours > 0.8 * supply_hours THEN 'tight'
        WHEN actual_hours IS NOT NULL THEN 'ok'
    END AS actual_status
FROM planned p
LEFT JOIN hours USING (area, month)
LEFT JOIN away USING (as_of, month, full_name)
LEFT JOIN (SELECT user_id AS id, * FROM booked_person_month) USING (id, month)
GROUP BY as_of, month, role, area
