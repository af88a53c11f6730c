-- Opportunity rows in the planning months, with their weighted amount.
SELECT *, date_trunc('month', schedule_month)::DATE AS month,
    schedule_amount::DECIMAL(24, 2) * probability * 0.01 AS weighted,
    probability > 0 AND probability < 100 AS is_open
FROM opportunities
WHERE schedule_month BETWEEN DATE '2025-07-01' AND DATE '2025-10-31'
