WITH zones AS (
    SELECT enombre, numred, unnest(distribuye, recursive := true) FROM red_distribucion
), substations AS (
    SELECT enombre, numred, nsubestacion FROM zones WHERE nsubestacion IS NOT NULL
    EXCEPT
    SELECT enombre, numred, nsubestacion FROM zones WHERE consinstituciones <= consparticulares
)
SELECT enombre, transformadores FROM estacion WHERE enombre IN (SELECT enombre FROM substations)
