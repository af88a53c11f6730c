-- uses: stays
WITH usable AS (
    SELECT * FROM stays WHERE first_day <= coalesce(final_day, first_day)
), compared AS (
    SELECT s.row_id, bool_or(e.final_day IS NULL OR e.final_day >= s.first_day) AS is_overlap,
        min(s.first_day - e.final_day - 1)::INT AS days_between
    FROM usable s JOIN usable e USING (email_key, org_kind)
    WHERE e.first_day < s.first_day OR (e.first_day = s.first_day AND e.row_id < s.row_id)
    GROUP BY s.row_id
)
SELECT row_id, email_key AS email, org_kind,
    CASE
        WHEN first_day IS NULL THEN 'no_start'
        WHEN final_day < first_day THEN 'reversed'
        WHEN is_overlap THEN 'overlap'
        WHEN days_between > 0 THEN 'gap'
    END AS issue,
    if(issue = 'gap', days_between, NULL) AS gap_days
FROM stays LEFT JOIN compared USING (row_id)
WHERE org_kind IS NOT NULL AND issue IS NOT NULL
