SELECT cnombre, capitalsocial, sum(numacciones)::BIGINT AS total_shares
FROM (SELECT numred, unnest(pertenece, recursive := true) FROM red_distribucion)
WHERE cnombre IS NOT NULL
  AND capitalsocial > 50
  AND numred NOT IN (SELECT numred_envia FROM envia_energia UNION SELECT numred_recibe FROM envia_energia)
GROUP BY cnombre, capitalsocial
HAVING sum(numacciones) > 25000
