-- uses: pay, bands
SELECT p.row_id, d AS comp_effective_date,
    count(b.row_id) OVER (PARTITION BY p.row_id) AS candidates,
    comp_group, b.department AS band_department, roles_titles, step_level,
    target AS target_annual_salary_usd, named_start AS band_start, named_end AS band_end
FROM pay p
LEFT JOIN bands b
    ON upper(rtrim(step_level, ' '))
        = upper(rtrim(trim(p.level, ' ') || ' - Step ' || trim(p.step, ' '), ' '))
    AND d BETWEEN named_start AND coalesce(named_end, DATE '9999-12-31')
QUALIFY row_number() OVER (PARTITION BY p.row_id ORDER BY named_start DESC, b.row_id DESC) = 1
