-- uses: report
SELECT * FROM report
