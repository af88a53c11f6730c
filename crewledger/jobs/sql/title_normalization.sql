WITH dictionary (short, canonical) AS (
    VALUES ('Sr. Designer', 'Senior Designer'), ('Sr Designer', 'Senior Designer'),
        ('Sr. Strategist', 'Senior Strategist'), ('Sr Strategist', 'Senior Strategist'),
        ('Sr. Engineer', 'Senior Engineer'), ('Sr Engineer', 'Senior Engineer'),
        ('Jr. Designer', 'Junior Designer'), ('Jr. Engineer', 'Junior Engineer'),
        ('Program Mgr', 'Program Manager')
)
SELECT row_id, title, coalesce(canonical, title) AS canonical_title, canonical IS NOT NULL AS mapped
FROM title_history LEFT JOIN dictionary ON lower(short) = lower(trim(title, ' '))
