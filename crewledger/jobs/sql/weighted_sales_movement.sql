-- uses: statements
WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(changed_at)), TIMESTAMP '2025-06-01', INTERVAL 1 MONTH
    ))::DATE AS month
    FROM statements
), stated AS (
    SELECT engagement_name, month,
        arg_max(probability, n) FILTER (changed_at < month) AS at_opening,
        arg_max(probability, n) AS at_closing
    FROM statements JOIN months ON changed_at < month + INTERVAL 1 MONTH
    GROUP BY ALL
), valued AS (
    SELECT coalesce(nullif(upper(trim(region, ' ')), ''), 'UNKNOWN') AS area, month, at_closing,
        coalesce(at_opening NOT IN (0, 100), FALSE) AS was_open,
        at_closing NOT IN (0, 100) AS is_open,
        coalesce(schedule_amount, 0)::DECIMAL(24, 2) * 0.01 AS point,
        if(was_open, point * at_opening, 0) AS opening,
        if(is_open, point * at_closing, 0) AS closing
    FROM opportunities JOIN stated USING (engagement_name)
)
SELECT area AS region, month,
    sum(opening)::DECIMAL(28, 6) AS opening_amount,
    sum(if(was_open, 0, closing))::DECIMAL(28, 6) AS added_amount,
    sum(if(was_open AND is_open, closing - opening, 0))::DECIMAL(28, 6) AS revised_amount,
    sum(if(at_closing = 100, opening, 0))::DECIMAL(28, 6) AS won_amount,
    sum(if(at_closing = 0, opening, 0))::DECIMAL(28, 6) AS lost_amount,
    sum(closing)::DECIMAL(28, 6) AS closing_amount
FROM valued
WHERE was_open OR is_open
GROUP BY ALL
