SELECT DISTINCT enombre, transformadores
FROM estacion JOIN red_distribucion USING (enombre)
WHERE enombre LIKE 'M%'
  AND numred IN (SELECT numred_envia FROM envia_energia INTERSECT SELECT numred_recibe FROM envia_energia)
