SELECT * FROM leave_records
UNION ALL BY NAME
SELECT *, 99::BIGINT AS batch_id, TIMESTAMP '2025-07-01 00:00:00' AS batch_last_run
FROM leave_additions
