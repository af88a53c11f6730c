-- uses: pay
WITH RECURSIVE levels AS (
    SELECT employee_key, year(checked) AS year,
        coalesce(nullif(upper(trim(level, ' ')), ''), 'UNKNOWN') AS level
    FROM pay
    JOIN (VALUES (DATE '2024-06-30'), (DATE '2025-06-30')) AS checks (checked)
        ON checked BETWEEN d AND coalesce(salary_end_date, DATE '9999-12-31')
    WHERE employee_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_key, checked ORDER BY d DESC, row_id DESC) = 1
), rates AS (
    SELECT a.level, b.level AS next_level,
        count(*) / sum(count(*)) OVER (PARTITION BY a.level) AS rate
    FROM levels a LEFT JOIN levels b ON b.employee_key = a.employee_key AND b.year = 2025
    WHERE a.year = 2024
    GROUP BY a.level, b.level
), projection AS (
    SELECT 0 AS years_ahead, level, count(*)::DOUBLE AS expected_headcount
    FROM levels WHERE year = 2025 GROUP BY level
    UNION ALL
    SELECT years_ahead + 1, coalesce(next_level, p.level),
        sum(expected_headcount * coalesce(rate, 1))
    FROM projection p LEFT JOIN rates r ON r.level = p.level
    WHERE years_ahead < 5 AND (rate IS NULL OR next_level IS NOT NULL)
    GROUP BY 1, 2
)
SELECT * FROM projection
