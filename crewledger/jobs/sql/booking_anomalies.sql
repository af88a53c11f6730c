-- uses: booked_person_month
WITH centred AS (
    SELECT *, median(booked_hours::DECIMAL(28, 6)) OVER (PARTITION BY user_id) AS middle
    FROM booked_person_month
    WHERE month < DATE '2025-07-01'
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 6
), spread AS (
    SELECT *, abs(booked_hours - middle) AS distance,
        median(abs(booked_hours - middle)) OVER (PARTITION BY user_id) AS typical
    FROM centred
)
SELECT user_id, month, booked_hours, middle::DOUBLE AS median_hours,
    typical::DOUBLE AS typical_deviation, if(booked_hours > middle, 'high', 'low') AS direction
FROM spread
WHERE distance > 4 * typical AND distance > 9
