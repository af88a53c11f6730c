-- uses: pay, stays
WITH latest AS (
    SELECT DISTINCT p.row_id, email_key, org_kind, first_day, org_unit
    FROM pay p JOIN stays s USING (email_key)
    WHERE org_kind IS NOT NULL AND first_day <= d AND (final_day IS NULL OR final_day >= d)
    QUALIFY rank() OVER (PARTITION BY p.row_id, org_kind ORDER BY first_day DESC) = 1
), tied AS (
    SELECT * FROM latest QUALIFY count(*) OVER (PARTITION BY row_id, org_kind) > 1
)
SELECT email_key AS email, org_kind, first_day AS assignment_start_date, org_unit,
    count(*) AS salary_rows
FROM tied
GROUP BY ALL
