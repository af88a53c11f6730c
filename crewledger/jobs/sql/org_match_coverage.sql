-- uses: enriched_leaders, enriched_bookings, current_units
WITH counted AS (
    SELECT 'users' AS dataset, email, org_department FROM enriched_leaders
    UNION ALL SELECT 'bookings', email, org_department FROM enriched_bookings
), causes AS (
    SELECT dataset, CASE
        WHEN coalesce(email, '') = '' THEN 'email'
        WHEN email NOT IN (SELECT email FROM current_units) THEN 'row'
        WHEN org_department IS NULL THEN 'department'
        ELSE 'nothing'
    END AS lacks
    FROM counted
)
SELECT dataset, count(lacks) AS row_count, count(*) FILTER (lacks = 'email') AS no_email,
    count(*) FILTER (lacks = 'row') AS no_snapshot_row,
    count(*) FILTER (lacks = 'department') AS null_department,
    count(*) FILTER (lacks <> 'nothing') AS without_department
FROM (VALUES ('users'), ('bookings')) AS datasets (dataset) LEFT JOIN causes USING (dataset)
GROUP BY dataset
