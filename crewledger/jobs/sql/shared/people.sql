-- Users with their full name and calendar region.
SELECT *, first_name || ' ' || last_name AS full_name,
    CASE WHEN location IN ('Dubai', 'Abu Dhabi') THEN 'UAE' ELSE 'US' END AS region
FROM staff_users
