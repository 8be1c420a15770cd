SELECT DISTINCT cnombre
FROM (SELECT numred, unnest(pertenece, recursive := true) FROM red_distribucion)
WHERE cnombre LIKE 'C%'
  AND numred IN (SELECT numred_envia FROM envia_energia EXCEPT SELECT numred_recibe FROM envia_energia)
