-- uses: pay, bands
WITH dated AS (
    SELECT *, if(d < DATE '2016-01-01', DATE '2016-01-01', d) AS band_date FROM pay
), candidates AS (
    SELECT p.row_id, b.row_id AS band_row_id, band_start,
        {'level': b.level, 'step': b.step, 'target': target} AS band,
        list_contains(departments, upper(trim(coalesce(p.department, division), ' '))) AS is_listed
    FROM dated p
    JOIN bands b ON band_date BETWEEN band_start AND coalesce(band_end, DATE '9999-12-31')
    WHERE list_contains(titles, upper(trim(job_title, ' ')))
), tiers AS (
    SELECT row_id, count(*) FILTER (is_listed) AS listed, count(*) AS titled,
        first(band ORDER BY band_start DESC, band_row_id DESC) FILTER (is_listed) AS tier1,
        first(band ORDER BY band_start DESC, band_row_id DESC) AS tier2
    FROM candidates GROUP BY row_id
)
SELECT row_id, band_date, coalesce(tier1.level, tier2.level) AS level,
    coalesce(tier1.step, tier2.step) AS step,
    coalesce(tier1.target, tier2.target) AS target_annual_salary_usd,
    coalesce(listed, 0) AS tier1_candidates, coalesce(titled, 0) AS tier2_candidates
FROM dated LEFT JOIN tiers USING (row_id)
