WITH listed AS (
    SELECT row_number() OVER (ORDER BY volumen DESC NULLS LAST, numred_envia, numred_recibe) AS list_position, *
    FROM envia_energia
)
SELECT *
FROM listed
WHERE list_position BETWEEN 2 AND 3
   OR (list_position > 3 AND volumen IS NOT DISTINCT FROM (SELECT volumen FROM listed WHERE list_position = 3))
