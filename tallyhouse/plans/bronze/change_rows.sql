-- The raw customer changes that other statements read; replaced where landed files count too.
SELECT * FROM customer_feed
