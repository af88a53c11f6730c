-- The usable statements of each engagement, numbered in order.
SELECT engagement_name, changed_at, probability,
    row_number() OVER (PARTITION BY engagement_name ORDER BY changed_at, row_id) AS n
FROM opportunity_history
WHERE engagement_name IS NOT NULL AND changed_at IS NOT NULL AND probability BETWEEN 0 AND 100
