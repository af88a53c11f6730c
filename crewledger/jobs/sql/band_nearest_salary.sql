-- uses: pay, bands
SELECT p.row_id, b.row_id AS band_row_id, b.level AS mapped_level, b.step AS mapped_step,
    target AS target_annual_salary_usd, 100 * (salary - target) / target AS variance_pct,
    coalesce(
        upper(trim(p.level, ' ')) = upper(b.level) AND upper(trim(p.step, ' ')) = upper(b.step),
        FALSE
    ) AS agrees
FROM pay p
LEFT JOIN bands b ON target > 0 AND d BETWEEN band_start AND coalesce(band_end, DATE '9999-12-31')
WHERE salary IS NOT NULL AND upper(rtrim(salary_currency, ' ')) = 'USD'
QUALIFY row_number() OVER (
    PARTITION BY p.row_id
    ORDER BY abs(salary - target) / target, target, band_start DESC, b.row_id DESC
) = 1
