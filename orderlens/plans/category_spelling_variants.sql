-- Categories stored under more than one spelling that differ only in case or surrounding spaces.
SELECT lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS normalized_category,
       list_sort(list(DISTINCT category)) AS spellings,
       CAST(COUNT(*) AS BIGINT) AS products
FROM shop_products
WHERE category IS NOT NULL
GROUP BY 1
HAVING COUNT(DISTINCT category) >= 2
