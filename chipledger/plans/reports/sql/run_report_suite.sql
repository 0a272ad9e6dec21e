-- The number of rows in each of the thirteen standard reports.
WITH implants AS (
    SELECT strip_accents(lower(rtrim(species, ' '))) AS species,
           strip_accents(lower(rtrim(site, ' '))) AS site,
           implanted_on, date_trunc('month', implanted_on) AS month_start,
           implanted_on - born_on AS gap
    FROM pets p JOIN chips c ON c.id = p.chip_id
),
initials AS (SELECT DISTINCT upper(strip_accents(left(name, 1))) AS initial FROM pets),
lines(report_no) AS (
    SELECT 1
    UNION ALL SELECT 2 FROM implants
        WHERE species = 'caninos' AND implanted_on >= DATE '2023-08-31' GROUP BY site
    UNION ALL SELECT 3 FROM implants
        WHERE species = 'felinos' AND site = 'clinica brezal' AND implanted_on >= DATE '2023-08-31'
        GROUP BY month_start
    UNION ALL SELECT 4 FROM implants
        WHERE species = 'felinos' AND implanted_on >= DATE '2024-02-29' GROUP BY month_start, site
    UNION ALL SELECT 5 FROM implants WHERE gap = 100
    UNION ALL SELECT 6 FROM implants WHERE gap = 100 AND site = 'clinica almizar'
    UNION ALL SELECT 7 FROM implants WHERE gap BETWEEN 95 AND 105 AND site = 'clinica brezal'
    UNION ALL SELECT 8 FROM implants
        WHERE gap BETWEEN 90 AND 125 AND site = 'clinica torden' AND species = 'felinos'
    UNION ALL SELECT 9 FROM pets
        GROUP BY strip_accents(lower(rtrim(owner, ' '))) HAVING count(*) > 1
    UNION ALL SELECT 10 FROM initials WHERE initial = 'A'
    UNION ALL SELECT 11 FROM initials WHERE initial IN ('B', 'C', 'D')
    UNION ALL SELECT 12 FROM implants
    UNION ALL SELECT 13 FROM chips WHERE implanted_on >= DATE '2024-08-21'
)
SELECT reports.no::INT AS report_no, count(lines.report_no) AS row_count
FROM range(1, 14) reports(no) LEFT JOIN lines ON lines.report_no = reports.no
GROUP BY 1
