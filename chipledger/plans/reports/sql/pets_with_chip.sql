-- Pets whose chip exists.
SELECT name, species, breed FROM pets WHERE chip_id IN (SELECT id FROM chips)
