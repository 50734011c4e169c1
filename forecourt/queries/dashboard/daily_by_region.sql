-- needs: known_closes
WITH suburb_closes AS (FROM known_closes)
FROM (${suburb_statistics})
