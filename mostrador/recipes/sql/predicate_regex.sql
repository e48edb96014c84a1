-- Each delivered address and whether it is well formed.
SELECT DISTINCT email, CASE WHEN email IS NOT NULL THEN has_email END AS is_well_formed FROM judged_customers
