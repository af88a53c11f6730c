-- uses: pay, stays
SELECT DISTINCT p.row_id, d AS comp_effective_date, org_kind, org_unit,
    first_day AS assignment_start_date
FROM pay p
LEFT JOIN stays s ON s.email_key = p.email_key
    AND org_kind IS NOT NULL AND first_day <= d AND coalesce(final_day, DATE '9999-12-31') >= d
QUALIFY rank() OVER (PARTITION BY p.row_id, org_kind ORDER BY first_day DESC) = 1
