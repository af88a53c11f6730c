-- uses: leaders, booked_person_month, working_hours
SELECT *, 100 * booked_hours / nullif(available_hours, 0) AS utilization_pct
FROM (
    SELECT user_id, month,
        (
            SELECT sum(booked_hours) FROM booked_person_month ahead
            WHERE ahead.user_id = b.user_id
                AND date_diff('month', b.month, ahead.month) BETWEEN 0 AND 3
        )::DECIMAL(22, 2) AS booked_hours,
        (
            SELECT if(count(available_hours) = 4, sum(available_hours), NULL) FROM working_hours h
            WHERE h.region = u.region AND date_diff('month', b.month, h.month) BETWEEN 0 AND 3
        )::BIGINT AS available_hours
    FROM booked_person_month b JOIN leaders u ON id = user_id
)
