-- The raw payments that other statements read; replaced where landed files count too.
SELECT * FROM transaction_feed
