-- uses: pay, stays
WITH winners AS (
    SELECT p.row_id, org_kind, org_unit, first_day, final_day
    FROM pay p JOIN stays s USING (email_key)
    WHERE first_day <= d AND (final_day IS NULL OR final_day >= d)
    QUALIFY row_number() OVER (
        PARTITION BY p.row_id, org_kind ORDER BY first_day DESC, s.row_id DESC
    ) = 1
)
SELECT p.row_id, d AS comp_effective_date,
    o.org_unit AS office_location, o.first_day AS office_location_start_date,
    o.final_day AS office_location_end_date,
    e.org_unit AS department, e.first_day AS department_start_date,
    e.final_day AS department_end_date,
    v.org_unit AS division, v.first_day AS division_start_date, v.final_day AS division_end_date
FROM pay p
LEFT JOIN winners o ON o.row_id = p.row_id AND o.org_kind = 'office'
LEFT JOIN winners e ON e.row_id = p.row_id AND e.org_kind = 'department'
LEFT JOIN winners v ON v.row_id = p.row_id AND v.org_kind = 'division'
