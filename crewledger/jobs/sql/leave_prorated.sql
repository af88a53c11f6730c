-- uses: taken_leave
WITH spans AS (
    SELECT *, greatest(first_day, final_day) AS until FROM taken_leave WHERE first_day IS NOT NULL
), spread AS (
    SELECT *,
        unnest(generate_series(date_trunc('month', first_day), until, INTERVAL 1 MONTH))::DATE
            AS month
    FROM spans
)
SELECT row_id, month, full_name,
    (least(until, last_day(month)) - greatest(first_day, month) + 1)::INT AS calendar_days,
    used::DOUBLE * calendar_days / (until - first_day + 1) AS days_used,
    scheduled::DOUBLE * calendar_days / (until - first_day + 1) AS days_scheduled
FROM spread
