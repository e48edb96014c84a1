-- Each clean line with its amount.
SELECT order_item_id, cantidad, precio_unitario, descuento, monto_total FROM clean_lines
