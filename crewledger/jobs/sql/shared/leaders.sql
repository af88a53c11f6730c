-- uses: people
SELECT * FROM people
WHERE role IN ('Design', 'Principal', 'Program Management', 'Strategy', 'Studio', 'Tech')
