-- uses: leader_months, calendar_rows, taken_leave
WITH record_days AS (
    SELECT row_id, full_name, employee_number,
        ((greatest(used, 0) + greatest(scheduled, 0)) * 100)::BIGINT
            * if(units ILIKE '%hour%', 1, 9) AS hundredths,
        unnest(generate_series(first_day, final_day, INTERVAL 1 DAY))::DATE AS weekday
    FROM taken_leave
    WHERE type IS DISTINCT FROM 'Work From Anywhere'
), weekdays AS (
    SELECT *, date_trunc('month', weekday)::DATE AS month,
        hundredths * count(*) OVER (PARTITION BY row_id, date_trunc('month', weekday))
            // count(*) OVER (PARTITION BY row_id) AS month_share
    FROM record_days WHERE isodow(weekday) <= 5
), lost AS (
    SELECT m.id, m.month, w.row_id, weekday, month_share
    FROM leader_months m
    JOIN calendar_rows c USING (region, month)
    JOIN weekdays w ON w.month = m.month AND (
        (w.full_name = m.full_name AND trim(w.full_name, ' ') <> '')
        OR (w.employee_number = m.employee_number AND trim(w.employee_number, ' ') <> '')
    )
    WHERE NOT list_contains(list_distinct(holidays), weekday)
        AND (closure IS NULL OR weekday < closure)
), by_amount AS (
    SELECT id, month, sum(taken) AS taken
    FROM (
        SELECT id, month, least(max(month_share), 900 * count(*)) AS taken
        FROM lost GROUP BY id, month, row_id
    )
    GROUP BY id, month
), away AS (
    SELECT id, month, least(max(taken), 900 * count(DISTINCT weekday))::BIGINT * 0.01 AS hours
    FROM lost JOIN by_amount USING (id, month) GROUP BY id, month
)
SELECT *, 100 * booked_hours::DOUBLE / nullif(available_hours, 0) AS utilization_pct
FROM (
    SELECT id AS user_id, month, coalesce(hours, 0)::DECIMAL(22, 2) AS leave_hours,
        (m.available_hours - least(m.available_hours, leave_hours))::DECIMAL(22, 2)
            AS available_hours,
        booked_hours::DECIMAL(22, 2) AS booked_hours
    FROM leader_months m LEFT JOIN away USING (id, month)
)
