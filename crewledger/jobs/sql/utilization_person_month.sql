-- uses: people, booked_person_month, working_hours
SELECT user_id, month, region, booked_hours, available_hours,
    100 * booked_hours / nullif(available_hours, 0) AS utilization_pct
FROM booked_person_month JOIN people ON id = user_id LEFT JOIN working_hours USING (region, month)
