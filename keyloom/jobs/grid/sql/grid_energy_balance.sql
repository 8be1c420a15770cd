SELECT *, received - sent AS net_import
FROM (
    SELECT numred,
           (SELECT coalesce(sum(volumen), 0)::BIGINT FROM envia_energia WHERE numred_envia = numred) AS sent,
           (SELECT coalesce(sum(volumen), 0)::BIGINT FROM envia_energia WHERE numred_recibe = numred) AS received
    FROM red_distribucion
)
