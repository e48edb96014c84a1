-- The accounts that each account reaches through shared addresses.
WITH RECURSIVE addresses AS (
    SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS address
    FROM clean_customers
    WHERE regexp_full_match(trim(email, ' '), '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
),
links AS (
    SELECT unnest([customer_id, owner]) AS src, unnest([owner, customer_id]) AS dst
    FROM (SELECT customer_id, min(customer_id) OVER (PARTITION BY address) AS owner FROM addresses)
),
reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM clean_customers
    UNION
    SELECT dst, origin FROM reached JOIN links ON src = customer_id WHERE origin < dst
)
SELECT customer_id, min(origin) AS identity_id, count(*) OVER (PARTITION BY min(origin)) AS accounts
FROM reached
GROUP BY customer_id
