-- Chips per site and status, with subtotals and a total.
WITH judged AS (
    SELECT min(site) OVER (PARTITION BY strip_accents(lower(rtrim(site, ' ')))) AS site,
           CASE WHEN p.id IS NULL THEN 'unassigned'
                WHEN born_on > DATE '2024-07-02' THEN 'reserved'
                WHEN born_on IS NULL OR implanted_on IS NULL THEN 'unknown'
                ELSE 'implanted'
           END AS status
    FROM chips c
    LEFT JOIN (SELECT DISTINCT ON (chip_id) * FROM pets ORDER BY id) p ON p.chip_id = c.id
)
SELECT ['site_status', 'site', 'status', 'total'][1 + grouping(site, status)] AS grain,
       site, status, count(*) AS chips
FROM judged
GROUP BY CUBE (site, status)
