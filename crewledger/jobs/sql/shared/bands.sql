-- The pay scale with typed cells. The named_ dates accept only month names.
SELECT * REPLACE (trim(level, ' ') AS level, trim(step, ' ') AS step),
    try_cast(trim(replace(replace(annual_salary_usd, '$', ''), ',', ''), ' ') AS DECIMAL(12, 2))
        AS target,
    try_strptime(salary_start_effective_date, ['%B %d, %Y', '%b %d, %Y'])::DATE AS named_start,
    try_strptime(salary_end_effective_date, ['%B %d, %Y', '%b %d, %Y'])::DATE AS named_end,
    coalesce(named_start, try_strptime(salary_start_effective_date, '%Y-%m-%d')::DATE)
        AS band_start,
    coalesce(named_end, try_strptime(salary_end_effective_date, '%Y-%m-%d')::DATE) AS band_end,
    regexp_extract_all(replace(upper(coalesce(roles_titles, '')), ', ', ','), '[^,]+') AS titles,
    regexp_extract_all(replace(upper(coalesce(department, '')), ', ', ','), '[^,]+') AS departments
FROM salary_bands
