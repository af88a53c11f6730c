-- uses: statements
WITH decisions AS (
    SELECT engagement_name, probability = 100 AS is_won, min(changed_at) AS decided_at
    FROM statements s
    WHERE probability IN (0, 100) AND NOT EXISTS (
        FROM statements l
        WHERE l.engagement_name = s.engagement_name AND l.n > s.n AND l.probability <> s.probability
    )
    GROUP BY ALL
), rated AS (
    SELECT engagement_name, probability, min(changed_at) AS rated_at
    FROM statements WHERE probability NOT IN (0, 100)
    GROUP BY ALL
), amounts AS (
    SELECT engagement_name, sum(schedule_amount) AS amount
    FROM opportunities WHERE schedule_amount > 0
    GROUP BY ALL
)
SELECT year(rated_at)::INT AS year, probability, count(*) AS engagements,
    count(*) FILTER (is_won) AS won, count(*) FILTER (NOT is_won) AS lost,
    100 * won / nullif(won + lost, 0) AS win_pct,
    100 * coalesce(sum(amount) FILTER (is_won), 0) / sum(amount) FILTER (is_won IS NOT NULL)
        AS amount_win_pct,
    median(decided_at::DATE - rated_at::DATE)::DOUBLE AS median_days
FROM rated LEFT JOIN decisions USING (engagement_name) LEFT JOIN amounts USING (engagement_name)
GROUP BY 1, 2
