-- uses: event_versions, current_events
WITH interim_events AS (
    SELECT *
    FROM event_versions
    WHERE valid_from < TIMESTAMP '2024-01-01'
    QUALIFY version_no = max(version_no) OVER (PARTITION BY row_id) AND NOT is_deleted
),
affected AS (
    SELECT aeterm, usubjid, 'interim' AS cut FROM interim_events WHERE trtemfl = 'Y'
    UNION
    SELECT aeterm, usubjid, 'final' FROM current_events WHERE trtemfl = 'Y'
)
SELECT aeterm,
       count(*) FILTER (cut = 'interim') AS n_interim,
       count(*) FILTER (cut = 'final') AS n_final,
       count(DISTINCT usubjid) - n_interim AS n_gained,
       count(DISTINCT usubjid) - n_final AS n_lost
FROM affected
WHERE usubjid IS NOT NULL
GROUP BY aeterm
