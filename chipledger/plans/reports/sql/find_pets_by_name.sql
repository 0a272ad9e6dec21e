-- The pets found by the three sample lookups.
SELECT asked, id, name, species, breed
FROM pets
JOIN (VALUES ('ambrel'), ('D''Orlo'), ('Brizko'' OR ''1''=''1')) lookups(asked)
  ON strip_accents(lower(rtrim(name, ' '))) = strip_accents(lower(rtrim(asked, ' ')))
