WITH delivery AS (
    SELECT unnest(entregas, recursive := true) FROM estacion
), holding AS (
    SELECT unnest(pertenece, recursive := true) FROM red_distribucion
), supply AS (
    SELECT numred, unnest(distribuye, recursive := true) FROM red_distribucion
), mention (table_name, row_key, attributes, is_valid) AS (
    SELECT 'productor', pnombre, '', true FROM delivery
    UNION ALL
    SELECT 'nuclear', pnombre, [numreactores, residuos]::VARCHAR, numreactores >= 0 AND residuos >= 0
    FROM delivery WHERE residuos IS NOT NULL
    UNION ALL
    SELECT 'compania', cnombre, [capitalsocial]::VARCHAR, coalesce(capitalsocial, 0) >= 0 FROM holding
    UNION ALL
    SELECT 'provincia', provincia, '', true FROM supply
    UNION ALL
    SELECT 'zona', zcodigo,
           [consumomedio, consinstituciones, consparticulares, consempresas]::VARCHAR || coalesce(':' || provincia, ''),
           provincia IS NOT NULL AND consumomedio >= 0 AND consinstituciones >= 0 AND consparticulares >= 0
               AND consempresas >= 0
    FROM supply
    UNION ALL
    SELECT 'subestacion', nsubestacion, numred::VARCHAR, true FROM supply
)
SELECT table_name, row_key, count(*) AS n_entries, count(DISTINCT attributes) AS n_versions,
       CASE WHEN n_versions > 1 THEN 'conflict' WHEN bool_and(is_valid) THEN 'loaded' ELSE 'invalid' END AS outcome
FROM mention
WHERE row_key IS NOT NULL
GROUP BY table_name, row_key
