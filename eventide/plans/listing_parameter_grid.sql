-- Every listing once per forest size.
SELECT listing_id, CAST(t.trees AS INTEGER) AS trees, target
FROM listings CROSS JOIN (SELECT unnest([10, 20, 50]) AS trees) t
