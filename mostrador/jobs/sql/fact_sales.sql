-- The fact in which versions multiply rows.
SELECT * FROM fact
