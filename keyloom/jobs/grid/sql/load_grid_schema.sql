WITH deliveries AS (
    SELECT enombre, unnest(entregas, recursive := true) FROM estacion
), lines AS (
    SELECT numred, unnest(lineas, recursive := true) FROM red_distribucion
), holdings AS (
    SELECT numred, unnest(pertenece, recursive := true) FROM red_distribucion
), zones AS (
    SELECT numred, unnest(distribuye, recursive := true) FROM red_distribucion
), stations AS (
    SELECT enombre FROM estacion WHERE length(enombre) <= 15 AND transformadores BETWEEN 0 AND 999
), grids AS (
    SELECT numred FROM red_distribucion WHERE enombre IN (FROM stations) AND coalesce(longitudmaxima, 0) >= 0
), counts (table_name, rows_in, rows_loaded) AS (
    SELECT 'estacion', (SELECT count(*) FROM estacion), count(*) FROM stations
    UNION ALL
    SELECT 'red_distribucion', (SELECT count(*) FROM red_distribucion), count(*) FROM grids
    UNION ALL
    SELECT 'envia_energia', (SELECT count(*) FROM envia_energia), count(DISTINCT (numred_envia, numred_recibe))
    FROM envia_energia
    WHERE numred_envia IN (FROM grids) AND numred_recibe IN (FROM grids) AND volumen >= 0
    UNION ALL
    SELECT 'entrega', (SELECT count(*) FROM deliveries), count(DISTINCT (enombre, pnombre))
    FROM deliveries JOIN stations USING (enombre)
    WHERE pnombre IS NOT NULL AND fecha IS NOT NULL AND cantidad >= 0
    UNION ALL
    SELECT 'linea', (SELECT count(*) FROM lines), count(DISTINCT (numred, nlinea))
    FROM lines JOIN grids USING (numred)
    WHERE nlinea IS NOT NULL AND longitud >= 0
    UNION ALL
    SELECT 'pertenece', (SELECT count(*) FROM holdings), count(DISTINCT (numred, cnombre))
    FROM holdings JOIN grids USING (numred)
    WHERE cnombre IS NOT NULL AND coalesce(numacciones, 0) >= 0
    UNION ALL
    SELECT 'distribuye', (SELECT count(*) FROM zones), count(DISTINCT (nsubestacion, zcodigo))
    FROM zones JOIN grids USING (numred)
    WHERE nsubestacion IS NOT NULL AND zcodigo IS NOT NULL
)
SELECT *, rows_in - rows_loaded AS rows_rejected FROM counts
