-- uses: leave_matches
SELECT row_id, count(*) FILTER (by_name) AS leaders_by_name,
    count(*) FILTER (by_number) AS leaders_by_number,
    CASE
        WHEN bool_or(by_name AND by_number) THEN 'both'
        WHEN bool_or(by_name) AND bool_or(by_number) THEN 'conflict'
        WHEN bool_or(by_name) THEN 'name'
        WHEN bool_or(by_number) THEN 'number'
        ELSE 'none'
    END AS match_kind
FROM leave_records LEFT JOIN leave_matches USING (row_id)
GROUP BY row_id
