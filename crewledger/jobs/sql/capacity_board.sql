-- uses: leader_months, taken_leave, planned_sales
SELECT id AS user_id, m.month, m.full_name, role, m.region, available_hours,
    booked_hours::DECIMAL(22, 2) AS booked_hours,
    100 * booked_hours / nullif(available_hours, 0) AS utilization_pct,
    coalesce(away.used, 0)::DECIMAL(22, 2) AS leave_days_used,
    coalesce(away.scheduled, 0)::DECIMAL(22, 2) AS leave_days_scheduled,
    coalesce(sold.weighted, 0)::DECIMAL(28, 6) AS weighted_amount
FROM leader_months m,
    LATERAL (
        SELECT sum(used) AS used, sum(scheduled) AS scheduled FROM taken_leave t
        WHERE t.full_name = m.full_name AND first_day <= last_day(m.month) AND final_day >= m.month
    ) away,
    LATERAL (
        SELECT sum(weighted) AS weighted FROM planned_sales s
        WHERE primary_partner = m.full_name AND s.month = m.month
    ) sold
