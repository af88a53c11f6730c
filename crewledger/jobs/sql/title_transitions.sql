-- uses: title_log
WITH daily AS (
    SELECT *, upper(trim(title, ' ')) AS folded FROM title_log
    WHERE changed IS NOT NULL AND trim(title, ' ') <> ''
    QUALIFY row_id = max(row_id) OVER (PARTITION BY employee_key, changed)
), changes AS (
    SELECT * FROM daily
    QUALIFY folded IS DISTINCT FROM lag(folded) OVER (PARTITION BY employee_key ORDER BY changed)
), moves AS (
    SELECT employee_key, lag(folded) OVER career AS from_title, folded AS to_title,
        changed - lag(changed) OVER career AS days_held
    FROM changes
    WINDOW career AS (PARTITION BY employee_key ORDER BY changed)
)
SELECT from_title, to_title, count(*) AS moves, count(DISTINCT employee_key) AS employees,
    median(days_held) AS median_days
FROM moves
WHERE from_title IS NOT NULL
GROUP BY from_title, to_title
