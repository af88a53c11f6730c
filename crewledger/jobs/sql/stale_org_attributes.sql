-- uses: current_units
WITH compared AS (
    SELECT unnest(['department', 'division', 'location']) AS field,
        unnest([department, division, location]) AS recorded,
        unnest([org_department, org_division, org_office_location]) AS latest
    FROM staff_users u
    JOIN current_units c ON c.email = lower(regexp_replace(u.email, '^\s+|\s+$', '', 'g'))
)
SELECT field, coalesce(nullif(upper(trim(recorded, ' ')), ''), 'UNKNOWN') AS recorded_value,
    coalesce(nullif(upper(trim(latest, ' ')), ''), 'UNKNOWN') AS current_value, count(*) AS users
FROM compared
WHERE recorded_value <> current_value
GROUP BY 1, 2, 3
