-- Accounts sharing an email once case and surrounding white space are ignored.
SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS normalized_email,
       CAST(COUNT(*) AS BIGINT) AS account_count,
       list_sort(list(id)) AS customer_ids,
       CAST(COUNT(DISTINCT email) AS BIGINT) AS distinct_spellings
FROM shop_customers
WHERE email IS NOT NULL
GROUP BY 1
HAVING COUNT(*) >= 2
