-- uses: last_dates
SELECT * FROM last_dates
