-- Poll rows about a main side in some contest, without the excluded pollster.
SELECT * REPLACE (if(isnan(pct), NULL, pct) AS pct),
       replace(replace(replace(state, 'Maine CD-1', 'ME-01'), 'Maine CD-2', 'ME-02'),
               'Nebraska CD-2', 'NE-02') AS contest
FROM polls
WHERE state IS NOT NULL AND pollster IS DISTINCT FROM 'Pollwhistle'
  AND answer IN ('Belvane', 'Tarwick')
