WITH supplies AS (
    SELECT enombre, sum(cantidad) AS supply
    FROM (SELECT enombre, unnest(entregas, recursive := true) FROM estacion)
    GROUP BY enombre
), lines AS (
    SELECT sender.numred, unnest(sender.lineas, recursive := true)
    FROM envia_energia
    JOIN red_distribucion sender ON sender.numred = numred_envia
    JOIN red_distribucion receiver ON receiver.numred = numred_recibe
    JOIN supplies ON supplies.enombre = receiver.enombre
    WHERE supply = (SELECT min(supply) FROM supplies)
)
SELECT numred, nlinea, longitud FROM lines
