WITH keyed AS (
    SELECT 'bookings' AS table_name, [booking_id::VARCHAR] AS parts, booking_date AS dated
    FROM bookings
    UNION ALL SELECT 'staff_users', [email], hire_date FROM staff_users
    UNION ALL
    SELECT 'comp_history', [employee_number, salary_start_date::VARCHAR], salary_start_date
    FROM comp_history
    UNION ALL
    SELECT 'title_history', [employee_number, title_change_date::VARCHAR], title_change_date
    FROM title_history
    UNION ALL
    SELECT 'org_assignments', [email, org_type, assignment_start_date::VARCHAR],
        assignment_start_date
    FROM org_assignments
    UNION ALL
    SELECT 'opportunities', [engagement_name, schedule_month::VARCHAR], schedule_month
    FROM opportunities
), per_key AS (
    SELECT table_name, list_count(parts) = len(parts) AS is_whole, count(*) AS copies,
        min(dated) AS earliest, max(dated) AS latest
    FROM keyed GROUP BY table_name, parts
), shapes (table_name, column_count) AS (
    VALUES ('bookings', 10), ('staff_users', 11), ('comp_history', 20), ('title_history', 6),
        ('org_assignments', 6), ('opportunities', 9)
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count, column_count,
    coalesce(sum(copies) FILTER (NOT is_whole), 0)::BIGINT AS null_key_rows,
    count(*) FILTER (is_whole) AS distinct_keys,
    count(*) FILTER (is_whole AND copies > 1) AS duplicated_keys,
    coalesce(max(copies) FILTER (is_whole), 0) AS largest_key_rows,
    min(earliest) AS earliest_date, max(latest) AS latest_date
FROM shapes LEFT JOIN per_key USING (table_name)
GROUP BY table_name, column_count
