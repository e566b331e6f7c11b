-- uses: current_events
SELECT actarm, aesev, count(*) AS n_events, count(amendment_id) AS n_amended
FROM current_events
WHERE trtemfl = 'Y' AND aesev IS NOT NULL
GROUP BY actarm, aesev
