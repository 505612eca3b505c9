-- The raw merchant records that other statements read; replaced where landed files count too.
SELECT * FROM merchant_feed
