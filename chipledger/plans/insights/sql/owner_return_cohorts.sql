-- How many owners come back, and how soon, by the year of their first implant.
WITH visits AS (
    SELECT DISTINCT strip_accents(lower(rtrim(owner, ' '))) AS owner, implanted_on
    FROM pets p JOIN chips c ON c.id = p.chip_id
    WHERE implanted_on <= DATE '2024-08-31'
),
firsts AS (
    SELECT year(implanted_on)::INT AS first_year,
           lead(implanted_on) OVER history - implanted_on AS wait
    FROM visits
    WINDOW history AS (PARTITION BY owner ORDER BY implanted_on)
    QUALIFY row_number() OVER history = 1
)
SELECT first_year, count(*) AS owners, count(wait) AS returned,
       count(*) FILTER (wait <= 365) AS returned_in_year, count(wait) / count(*) AS return_rate,
       median(wait)::DOUBLE AS median_days
FROM firsts
GROUP BY first_year
