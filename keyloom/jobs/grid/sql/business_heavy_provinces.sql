SELECT provincia, row_number() OVER (ORDER BY provincia DESC) AS list_position
FROM (SELECT unnest(distribuye, recursive := true) FROM red_distribucion)
WHERE provincia IS NOT NULL AND zcodigo IS NOT NULL AND consempresas > consinstituciones
GROUP BY provincia
HAVING count(DISTINCT zcodigo) > 1 AND max(consumomedio) > 20000
