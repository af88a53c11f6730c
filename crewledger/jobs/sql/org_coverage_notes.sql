-- uses: pay, stays, org_units_as_of
SELECT row_id, comp_effective_date,
    CASE WHEN email_key IS NULL THEN 'missing work email' ELSE concat_ws(
        '; ',
        if(email_key NOT IN (SELECT email_key FROM stays), 'no org-units for email', NULL),
        if(department_start_date IS NULL, 'no Department covering comp date', NULL),
        if(division_start_date IS NULL, 'no Division covering comp date', NULL),
        if(office_location_start_date IS NULL, 'no Office Location covering comp date', NULL)
    ) END AS org_units_notes
FROM pay JOIN org_units_as_of USING (row_id)
