SELECT 'role' AS field, role AS value, count(*) AS row_count
FROM staff_users
WHERE role NOT IN ('Design', 'Principal', 'Program Management', 'Strategy', 'Studio', 'Tech')
GROUP BY role
UNION ALL
SELECT 'leave_type', type, count(*)
FROM leave_records
WHERE type NOT IN (
    'Vacation', 'UAE Vacation', 'Work From Anywhere', 'Sick', 'UAE Sick Time',
    'Parental Leave (UAE)', 'Prenatal Leave', 'Family Caregiver Leave',
    'Family Caregiver Leave (UAE)', 'Bereavement', 'Jury Duty', 'UAE Study Leave'
)
GROUP BY type
UNION ALL
SELECT 'org_type', org_type, count(*)
FROM org_assignments
WHERE lower(trim(org_type, ' ')) NOT IN (
    'department', 'departments', 'division', 'divisions',
    'office location', 'office locations', 'location', 'locations', 'office'
)
GROUP BY org_type
