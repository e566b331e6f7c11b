-- uses: population
SELECT 'arm_size' AS metric, actarm, count(*) AS n FROM population GROUP BY actarm
UNION ALL SELECT 'population', NULL, count(*) FROM population
UNION ALL SELECT 'teae_records', NULL, count(*) FROM adae WHERE trtemfl = 'Y'
