WITH RECURSIVE reached (numred, hops) USING KEY (numred) AS (
    SELECT DISTINCT numred, 0
    FROM red_distribucion JOIN (SELECT enombre, unnest(entregas, recursive := true) FROM estacion) USING (enombre)
    WHERE residuos > 25000
    UNION ALL
    SELECT DISTINCT numred_recibe, hops + 1
    FROM reached JOIN envia_energia ON numred_envia = numred
    WHERE numred_recibe IN (SELECT numred FROM red_distribucion)
      AND numred_recibe NOT IN (SELECT numred FROM recurring.reached)
)
SELECT numred, hops FROM red_distribucion LEFT JOIN reached USING (numred)
