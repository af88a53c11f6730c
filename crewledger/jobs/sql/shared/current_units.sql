-- uses: snapshot_rows
SELECT email, row_id, dept AS org_department, division AS org_division,
    office AS org_office_location
FROM snapshot_rows
QUALIFY row_id = max(row_id) OVER (PARTITION BY email)
