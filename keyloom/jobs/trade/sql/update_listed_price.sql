SELECT entry_id, dealer_id, precio AS previous_price, 60 AS price
FROM price_list
WHERE ciudad = 'Puerto Velisa' AND producto = 'Zapatos'
