-- uses: taken_leave
SELECT moment::DATE AS leave_date, coalesce(office_location, 'Unknown') AS office_location,
    vacation_category, count(DISTINCT full_name) AS people_away, count(*) AS records
FROM taken_leave
JOIN generate_series(DATE '2025-07-01', DATE '2025-10-31', INTERVAL 1 DAY) AS calendar (moment)
    ON moment::DATE BETWEEN first_day AND final_day
WHERE full_name IS NOT NULL
GROUP BY 1, 2, 3
