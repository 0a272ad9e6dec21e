-- The seven views, with the sizes of those that are not withdrawn.
WITH implants AS (SELECT implanted_on FROM pets JOIN chips ON chips.id = chip_id),
sizes(view_name, row_count) AS (
    SELECT 'recent_and_reserved', count(*) FROM implants WHERE implanted_on >= DATE '2024-08-21'
    UNION ALL
    SELECT 'last_six_months', count(*) FROM implants WHERE implanted_on >= DATE '2024-02-29'
    UNION ALL
    SELECT 'owners_with_several_pets', count(*) FROM (
        SELECT 1 FROM pets GROUP BY strip_accents(lower(rtrim(owner, ' '))) HAVING count(*) > 1
    )
    UNION ALL SELECT 'pets_redacted', count(*) FROM pets
    UNION ALL SELECT 'chips_masked', count(*) FROM chips
    UNION ALL VALUES ('breeds_with_species', NULL), ('recent_top_per_day', NULL)
)
SELECT view_name, row_count IS NOT NULL AS still_listed, row_count FROM sizes
