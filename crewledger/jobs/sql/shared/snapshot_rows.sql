-- Snapshot rows with a usable email.
SELECT *, lower(regexp_replace(work_email, '^\s+|\s+$', '', 'g')) AS email
FROM org_snapshot
WHERE regexp_matches(work_email, '\S')
