-- The day on which each person first joined top management.
-- uses: stays
SELECT email_key, min(first_day) AS cutoff_date
FROM stays
WHERE org_kind = 'division' AND upper(trim(org_unit, ' ')) = 'MLT' AND first_day IS NOT NULL
GROUP BY email_key
