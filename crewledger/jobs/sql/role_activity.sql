-- uses: leaders
SELECT role, count(DISTINCT id) AS users, count(*) AS records,
    count(*) / count(DISTINCT id) AS records_per_user
FROM bookings JOIN leaders ON id = user_id
GROUP BY role
