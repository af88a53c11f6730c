-- The salary rows that the diagnostic reports look at.
-- uses: pay
SELECT * FROM pay
WHERE is_consulting
    AND (start_date >= DATE '2016-01-01' OR upper(rtrim(user_status, ' ')) = 'ACTIVE')
