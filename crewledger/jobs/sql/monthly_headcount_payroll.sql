-- uses: pay, stays
WITH month_ends AS (
    SELECT last_day(month::DATE) AS month_end
    FROM generate_series(DATE '2016-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) AS months (month)
), in_force AS (
    SELECT * FROM pay
    JOIN month_ends ON month_end BETWEEN d AND coalesce(salary_end_date, DATE '9999-12-31')
    WHERE employee_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY employee_key, month_end ORDER BY d DESC, row_id DESC
    ) = 1
), placed AS (
    SELECT month_end, salary,
        coalesce(nullif(upper(trim(org_unit, ' ')), ''), 'UNKNOWN') AS division,
        coalesce(nullif(upper(trim(salary_currency, ' ')), ''), 'UNKNOWN') AS currency
    FROM in_force p
    LEFT JOIN stays s ON s.email_key = p.email_key AND org_kind = 'division'
        AND month_end BETWEEN first_day AND coalesce(final_day, DATE '9999-12-31')
    QUALIFY row_number() OVER (
        PARTITION BY p.row_id, month_end ORDER BY first_day DESC, s.row_id DESC
    ) = 1
)
SELECT month_end, division, currency, count(*) AS headcount,
    coalesce(sum(salary), 0)::DECIMAL(22, 2) AS total_salary
FROM placed
GROUP BY ALL
