SELECT 'US' AS region, month, net_working_hours AS available_hours FROM work_hours_us
UNION ALL
SELECT 'UAE', month, net_working_hours FROM work_hours_uae
