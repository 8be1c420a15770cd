WITH deliveries AS (
    SELECT enombre, unnest(entregas, recursive := true) FROM estacion
)
SELECT pnombre FROM deliveries WHERE pnombre IS NOT NULL AND residuos IS NOT NULL
EXCEPT
SELECT pnombre FROM deliveries JOIN red_distribucion USING (enombre)
