-- Exposure records in which treatment was given.
-- uses: dated_ex
SELECT * FROM dated_ex WHERE exdose > 0 OR (exdose = 0 AND extrt ILIKE '%placebo%')
