-- uses: dated_vs
WITH contacts AS (
    SELECT DISTINCT usubjid, vsdt AS last_seen
    FROM dated_vs
    WHERE usubjid IS NOT NULL
      AND vsdt IS NOT NULL
      AND (vsstresn IS NOT NULL OR vsstresc IS NOT NULL)
)
SELECT *,
       lead(last_seen) OVER in_order AS next_seen,
       (next_seen - last_seen)::INTEGER AS gap_days,
       count(*) OVER in_order AS contacts_before
FROM contacts
WINDOW in_order AS (PARTITION BY usubjid ORDER BY last_seen)
QUALIFY gap_days > 42
