-- Stretched price label.
SELECT listing_id, (1000 * target) ^ 2 / 2500000 AS stretched FROM listings
