-- uses: title_log
WITH daily AS (
    SELECT *, upper(trim(title, ' ')) AS folded FROM title_log
    WHERE changed IS NOT NULL AND title IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY employee_key, changed)
), changes AS (
    SELECT * FROM daily
    QUALIFY folded IS DISTINCT FROM lag(folded) OVER (PARTITION BY employee_key ORDER BY changed)
)
SELECT employee_key, changed AS valid_from,
    lead(changed) OVER (PARTITION BY employee_key ORDER BY changed) - 1 AS valid_to, title
FROM changes
