-- uses: pay, bands, band_nearest_salary
WITH mapped AS (
    SELECT row_id, band_row_id
    FROM band_nearest_salary JOIN pay USING (row_id)
    WHERE d < DATE '2022-02-01'
    UNION ALL
    SELECT p.row_id, first(b.row_id ORDER BY band_start DESC, b.row_id DESC)
    FROM pay p
    JOIN bands b
        ON upper(rtrim(step_level, ' '))
            = upper(rtrim(trim(p.level, ' ') || ' - Step ' || trim(p.step, ' '), ' '))
        AND d BETWEEN band_start AND coalesce(band_end, DATE '9999-12-31')
    WHERE d >= DATE '2022-02-01'
    GROUP BY p.row_id
)
SELECT p.row_id, d AS comp_effective_date, salary,
    if(d < DATE '2022-02-01', 'nearest', 'exact') AS method,
    band_row_id, b.level AS mapped_level, b.step AS mapped_step, target AS target_annual_salary_usd,
    CASE WHEN upper(rtrim(salary_currency, ' ')) = 'USD' AND target > 0
        THEN 100 * (salary - target) / target
    END AS variance_pct
FROM pay p
LEFT JOIN mapped m ON m.row_id = p.row_id
LEFT JOIN bands b ON b.row_id = band_row_id
WHERE is_consulting AND start_date >= DATE '2016-01-01'
