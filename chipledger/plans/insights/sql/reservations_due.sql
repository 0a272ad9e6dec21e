-- Each site's queue of reserved chips.
SELECT p.id AS pet_id, name AS pet_name, owner, code, site, born_on + 60 AS due_on,
       (due_on - DATE '2024-08-31')::INT AS days_left, row_number() OVER queue AS queue_no
FROM pets p JOIN chips c ON c.id = p.chip_id
WHERE born_on > DATE '2024-07-02'
WINDOW queue AS (PARTITION BY strip_accents(lower(rtrim(site, ' '))) ORDER BY born_on, p.id)
