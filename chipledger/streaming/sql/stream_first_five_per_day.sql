-- Each day's first five implants, once all chips have arrived.
SELECT implanted_on,
       (row_number() OVER (PARTITION BY implanted_on ORDER BY c.id, p.id))::INT AS day_rank,
       chip_id, code, p.id AS pet_id, name AS pet_name
FROM pets p JOIN chips c ON c.id = p.chip_id
WHERE implanted_on <= DATE '2024-08-31' AND born_on <= DATE '2024-07-02'
QUALIFY day_rank <= 5
