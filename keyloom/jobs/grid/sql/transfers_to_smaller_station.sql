WITH sized AS (
    SELECT numred, transformadores FROM red_distribucion JOIN estacion USING (enombre)
)
SELECT numred_envia, numred_recibe, volumen
FROM envia_energia
WHERE volumen > 16000
  AND (SELECT transformadores FROM sized WHERE numred = numred_envia)
    > (SELECT transformadores FROM sized WHERE numred = numred_recibe)
