-- uses: delivered_lines
SELECT * FROM delivered_lines
