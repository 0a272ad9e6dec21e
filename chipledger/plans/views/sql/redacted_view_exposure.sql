-- Per species, the pets whose redacted row is shared by one owner or by fewer than five.
WITH classes AS (
    SELECT min(species) AS species, count(*) AS members,
           count(DISTINCT strip_accents(lower(rtrim(owner, ' ')))) AS owners
    FROM pets
    GROUP BY strip_accents(lower(rtrim(name, ' '))), strip_accents(lower(rtrim(species, ' '))),
             strip_accents(lower(rtrim(breed, ' '))), born_on
)
SELECT min(species) AS species, sum(members)::BIGINT AS pets, count(*) AS classes,
       sum(if(owners = 1, members, 0))::BIGINT AS single_owner,
       sum(if(owners < 5, members, 0))::BIGINT AS under_five_owners,
       sum(if(owners = 1, members, 0)) / sum(members) AS exposed_share
FROM classes
GROUP BY strip_accents(lower(rtrim(species, ' ')))
