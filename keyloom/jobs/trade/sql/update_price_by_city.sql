SELECT entry_id, dealer_id, ciudad, producto, if(updated, 10, precio) AS precio, updated,
       max(entry.precio) FILTER (updated) OVER () AS returned_price
FROM (SELECT *, (ciudad = 'Puerto Velisa' AND producto = 'Zapatos') IS TRUE AS updated FROM price_list) entry
