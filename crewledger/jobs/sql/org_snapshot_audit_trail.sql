-- uses: snapshot_rows
SELECT row_id, field, email,
    if(row_number() OVER history = 1, 'insert', 'update') AS change_type,
    lag(new_value) OVER history AS old_value, new_value
FROM snapshot_rows UNPIVOT INCLUDE NULLS (new_value FOR field IN (dept, division, office))
WINDOW history AS (PARTITION BY email, field ORDER BY row_id)
QUALIFY old_value IS DISTINCT FROM new_value
