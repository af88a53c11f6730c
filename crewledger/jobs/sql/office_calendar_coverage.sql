-- uses: leader_months
SELECT location, region, coalesce(location IN ('Dubai', 'Abu Dhabi'), FALSE) AS is_listed,
    CASE if(is_listed, NULL, lower(strip_accents(regexp_replace(location, '^\s+|\s+$', '', 'g'))))
        WHEN 'dubai' THEN 'Dubai'
        WHEN 'abu dhabi' THEN 'Abu Dhabi'
    END AS resembles,
    count(DISTINCT id) AS leaders,
    sum(m.booked_hours)::DECIMAL(22, 2) AS booked_hours,
    count(DISTINCT month) FILTER (coalesce(available_hours, 0) = 0) AS unrated_months,
    sum(if(coalesce(available_hours, 0) = 0, m.booked_hours, 0))::DECIMAL(22, 2) AS unrated_hours
FROM leader_months m
GROUP BY location, region
