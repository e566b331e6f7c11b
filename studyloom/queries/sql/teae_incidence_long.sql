-- uses: incidence
SELECT * EXCLUDE (tenths), tenths / 10 AS pct FROM incidence
