-- Pets whose name starts with A, B, C or D, per letter.
SELECT upper(strip_accents(left(name, 1))) AS initial, count(*) AS pets
FROM pets
GROUP BY 1
HAVING initial IN ('A', 'B', 'C', 'D')
