-- uses: disposition
SELECT * EXCLUDE (row_id) FROM disposition
