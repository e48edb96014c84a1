-- The distinct typed order lines that pass the drop and fail rules.
SELECT * EXCLUDE (lote, monto_total) FROM clean_lines
