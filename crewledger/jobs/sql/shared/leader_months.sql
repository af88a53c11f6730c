-- Every leader in every planning month, with booked and available hours.
-- uses: leaders, planning_months, working_hours, booked_person_month
SELECT u.*, m.month, h.available_hours, coalesce(b.booked_hours, 0) AS booked_hours
FROM leaders u
JOIN planning_months m ON TRUE
LEFT JOIN working_hours h ON h.region = u.region AND h.month = m.month
LEFT JOIN booked_person_month b ON b.user_id = u.id AND b.month = m.month
