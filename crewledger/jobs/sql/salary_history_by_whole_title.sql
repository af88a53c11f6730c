-- uses: cohort, bands
WITH candidates AS (
    SELECT c.row_id, b.row_id AS band_row_id, named_start, target,
        upper(trim(roles_titles, ' ')) = nullif(upper(trim(job_title, ' ')), '') AS same_title,
        b.department ILIKE '%consult%' AS is_consulting,
        coalesce(division, own_division) ILIKE '%consult%'
            AND upper(rtrim(step_level, ' '))
                = upper(rtrim(trim(c.level, ' ') || ' - Step ' || trim(c.step, ' '), ' '))
            AS same_step
    FROM cohort c
    JOIN bands b
        ON comp_effective_date BETWEEN named_start AND coalesce(named_end, DATE '9999-12-31')
), targets AS (
    SELECT row_id, coalesce(
        first(target ORDER BY named_start DESC, band_row_id DESC)
            FILTER (same_title AND is_consulting),
        first(target ORDER BY named_start DESC, band_row_id DESC) FILTER (same_title),
        first(target ORDER BY named_start DESC, band_row_id DESC) FILTER (same_step)
    ) AS target_annual_salary_usd
    FROM candidates WHERE same_title OR same_step GROUP BY row_id
)
SELECT c.* EXCLUDE (own_division), target_annual_salary_usd
FROM cohort c LEFT JOIN targets t ON t.row_id = c.row_id
