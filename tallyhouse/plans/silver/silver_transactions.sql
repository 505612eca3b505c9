-- uses: valid_copies
SELECT * EXCLUDE (copy_no) FROM valid_copies WHERE copy_no = 1
