-- uses: leaders_leave
SELECT vacation_category, count(*) AS records,
    coalesce(sum(used), 0)::DECIMAL(22, 2) AS days_used,
    coalesce(sum(scheduled), 0)::DECIMAL(22, 2) AS days_scheduled,
    min(first_day) AS earliest_start, max(first_day) AS latest_start
FROM leaders_leave
GROUP BY vacation_category
