-- In typed tables, only the leave dates are text that has yet to be read.
WITH cells (table_name, column_name, value) AS (
    SELECT 'leave_records', 'start_date', start_date FROM leave_records
    UNION ALL SELECT 'leave_records', 'departure_date', departure_date FROM leave_records
    UNION ALL SELECT 'leave_additions', 'start_date', start_date FROM leave_additions
    UNION ALL SELECT 'leave_additions', 'departure_date', departure_date FROM leave_additions
)
SELECT table_name, column_name, 'date' AS expected_type, 'null' AS effect, value,
    count(*) AS row_count
FROM cells
WHERE regexp_matches(value, '[^\s\v]')
    AND (length(value) <> 10 OR try_strptime(value, ['%Y-%m-%d', '%m/%d/%Y']) IS NULL)
GROUP BY ALL
