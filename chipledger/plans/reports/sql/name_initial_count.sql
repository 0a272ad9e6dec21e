-- Pets whose name starts with an A.
SELECT upper(strip_accents(left(name, 1))) AS initial, count(*) AS pets
FROM pets
GROUP BY 1
HAVING initial = 'A'
