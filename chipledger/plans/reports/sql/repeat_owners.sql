-- Owners with more than one pet.
SELECT min(owner) AS owner, count(*) AS pets
FROM pets
GROUP BY strip_accents(lower(rtrim(owner, ' ')))
HAVING count(*) > 1
ORDER BY 2 DESC
