-- uses: pay, cutoffs
SELECT row_id, d AS comp_effective_date, cutoff_date,
    CASE
        WHEN d IS NULL OR d >= cutoff_date THEN 'dropped'
        WHEN salary_end_date IS NULL OR salary_end_date >= cutoff_date THEN 'capped'
        ELSE 'kept'
    END AS outcome,
    CASE outcome WHEN 'capped' THEN cutoff_date - 1 WHEN 'kept' THEN salary_end_date END
        AS resulting_end_date
FROM pay JOIN cutoffs USING (email_key)
