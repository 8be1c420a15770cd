WITH household_heavy AS (
    SELECT numred
    FROM (SELECT numred, unnest(distribuye, recursive := true) FROM red_distribucion)
    WHERE nsubestacion IS NOT NULL
    GROUP BY numred, nsubestacion
    HAVING sum(consparticulares) > sum(consempresas)
)
SELECT DISTINCT enombre, transformadores
FROM estacion JOIN red_distribucion USING (enombre)
WHERE transformadores > 800 AND numred NOT IN (FROM household_heavy)
