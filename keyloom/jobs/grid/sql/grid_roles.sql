SELECT numred,
       CASE WHEN numred IN (SELECT numred_envia FROM envia_energia)
            THEN if(numred IN (SELECT numred_recibe FROM envia_energia), 'both', 'send_only')
            ELSE if(numred IN (SELECT numred_recibe FROM envia_energia), 'receive_only', 'neither')
       END AS grid_role
FROM red_distribucion
