-- The safety population's treatment-emergent events, under each subject's own arm.
-- uses: population, teaes
SELECT population.*, aesoc, aeterm, aesev, aeser, aestdt
FROM population
JOIN teaes USING (usubjid)
