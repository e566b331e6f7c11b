SELECT actarm,
       adae.aesev AS recorded_aesev,
       CASE WHEN adae.aesev IN ('MILD', 'MODERATE', 'SEVERE') THEN adae.aesev END AS aesev,
       list_position(['MILD', 'MODERATE', 'SEVERE'], adae.aesev)::BIGINT AS severity_rank,
       count(*) AS n_events
FROM adae
WHERE trtemfl = 'Y' AND adae.aesev IS NOT NULL
GROUP BY actarm, adae.aesev
