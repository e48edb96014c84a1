-- The fact of one full load, which any split into deliveries must arrive at.
SELECT * FROM fact
