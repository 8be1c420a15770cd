WITH supplied AS (
    SELECT enombre FROM (SELECT enombre, unnest(entregas, recursive := true) FROM estacion) WHERE residuos > 30000
)
SELECT enombre, transformadores::BIGINT + if(chosen, 10, 0) AS transformadores, chosen
FROM (SELECT *, enombre IN (FROM supplied) AS chosen FROM estacion)
