WITH RECURSIVE transfers AS (
    SELECT numred_envia, numred_recibe
    FROM envia_energia
    WHERE numred_envia IN (SELECT numred FROM red_distribucion)
      AND numred_recibe IN (SELECT numred FROM red_distribucion)
), links (one, other) AS (
    FROM transfers UNION SELECT numred_recibe, numred_envia FROM transfers
), labels (numred, island_id, lowered) AS (
    SELECT numred, numred, true FROM red_distribucion
    UNION ALL
    SELECT own.numred, least(own.island_id, min(neighbour.island_id)), min(neighbour.island_id) < own.island_id
    FROM labels own
    JOIN links ON one = own.numred
    JOIN labels neighbour ON neighbour.numred = other
    WHERE EXISTS (SELECT 1 FROM labels WHERE lowered)
    GROUP BY own.numred, own.island_id
), islands AS (
    SELECT numred, min(island_id) AS island_id FROM labels GROUP BY numred
)
SELECT numred, island_id, count(*) OVER (PARTITION BY island_id) AS island_size FROM islands
