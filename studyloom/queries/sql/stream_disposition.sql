-- uses: disposition
SELECT * FROM disposition
