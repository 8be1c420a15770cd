WITH stations AS (
    SELECT enombre, transformadores AS stored, enombre IN (
        SELECT enombre FROM (SELECT enombre, unnest(entregas, recursive := true) FROM estacion) WHERE residuos > 30000
    ) AS supplied
    FROM estacion WHERE transformadores BETWEEN 0 AND 999
), first_update AS (
    SELECT *, max(proposed) OVER () <= 999 AS is_committed
    FROM (SELECT *, stored + if(supplied, 10, 0) AS proposed FROM stations)
), after_first AS (
    SELECT enombre, if(is_committed, proposed, stored) AS stored, supplied FROM first_update
), second_update AS (
    SELECT *, max(proposed) OVER () <= 999 AS is_committed
    FROM (SELECT *, stored + if(supplied AND stored <= 989, 10, 0) AS proposed FROM after_first)
)
SELECT update_no, enombre, proposed, proposed > 999 AS breaks_rule, is_committed,
       if(is_committed, proposed, stored) AS transformadores
FROM (SELECT 1 AS update_no, * FROM first_update UNION ALL SELECT 2, * FROM second_update)
