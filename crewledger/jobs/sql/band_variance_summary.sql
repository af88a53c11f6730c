-- uses: pay, bands
WITH banded AS (
    SELECT year(d)::INT AS year, upper(b.level) AS level, upper(b.step) AS step, salary, target
    FROM pay p
    JOIN bands b
        ON upper(trim(p.level, ' ')) = upper(b.level) AND upper(trim(p.step, ' ')) = upper(b.step)
        AND d BETWEEN band_start AND coalesce(band_end, DATE '9999-12-31')
    WHERE is_yearly_dollars AND b.level <> '' AND b.step <> ''
    QUALIFY row_number() OVER (PARTITION BY p.row_id ORDER BY band_start DESC, b.row_id DESC) = 1
)
SELECT year, level, step, count(*) AS salary_rows,
    count(*) FILTER (salary < target) AS below_target,
    count(*) FILTER (salary > target) AS above_target,
    median(100 * (salary - target) / target) AS median_variance_pct
FROM banded
WHERE target > 0
GROUP BY year, level, step
