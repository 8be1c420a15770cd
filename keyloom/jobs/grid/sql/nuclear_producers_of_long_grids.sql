SELECT pnombre, max(numreactores) AS numreactores,
       row_number() OVER (ORDER BY max(residuos) DESC, pnombre) AS list_position
FROM (SELECT enombre, transformadores, unnest(entregas, recursive := true) FROM estacion)
WHERE transformadores > 300
  AND residuos IS NOT NULL
  AND pnombre LIKE 'C%'
  AND enombre IN (SELECT enombre FROM red_distribucion WHERE longitudmaxima >= 125000 AND len(lineas) > 0)
GROUP BY pnombre
