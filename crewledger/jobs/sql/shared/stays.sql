-- Org assignments with an email, and their kind if they have one.
SELECT row_id, org_unit, lower(trim(email, ' ')) AS email_key,
    assignment_start_date AS first_day, assignment_end_date AS final_day,
    CASE
        WHEN lower(trim(org_type, ' ')) IN ('department', 'departments') THEN 'department'
        WHEN lower(trim(org_type, ' ')) IN ('division', 'divisions') THEN 'division'
        WHEN lower(trim(org_type, ' '))
            IN ('office location', 'office locations', 'location', 'locations', 'office')
            THEN 'office'
    END AS org_kind
FROM org_assignments
WHERE trim(email, ' ') <> ''
