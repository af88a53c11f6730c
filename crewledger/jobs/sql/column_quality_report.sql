WITH cells AS (
    SELECT 'bookings' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM bookings)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'staff_users', * FROM (SELECT COLUMNS(*)::VARCHAR FROM staff_users)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'leave_records', * FROM (SELECT COLUMNS(*)::VARCHAR FROM leave_records)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'opportunities', * FROM (SELECT COLUMNS(*)::VARCHAR FROM opportunities)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'comp_history', * FROM (SELECT COLUMNS(*)::VARCHAR FROM comp_history)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT known.table_name, known.column_name, count(c.column_name) AS row_count,
    count(c.column_name) - count(cell) AS null_count,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
    count(*) FILTER (trim(cell, ' ') <> '' AND (cell LIKE ' %' OR cell LIKE '% ')) AS padded_count,
    count(DISTINCT cell) AS distinct_count
FROM information_schema.columns known
LEFT JOIN cells c ON c.table_name = known.table_name AND c.column_name = known.column_name
WHERE known.table_name
    IN ('bookings', 'staff_users', 'leave_records', 'opportunities', 'comp_history')
GROUP BY 1, 2
