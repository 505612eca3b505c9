-- The raw payments without the files that the gate would hold.
-- with: payment_rows = payment_rows
-- uses: judged_files
SELECT * FROM transaction_feed ANTI JOIN (FROM judged_files WHERE held) USING (_source_file)
