-- uses: taken_leave, leave_matches
SELECT * FROM taken_leave WHERE row_id IN (SELECT row_id FROM leave_matches)
