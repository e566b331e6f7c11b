-- The safety population.
-- uses: dated_dm
SELECT * FROM dated_dm WHERE actarm <> 'Screen Failure'
