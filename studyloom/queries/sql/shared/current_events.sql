-- The adverse events once all amendments are applied.
-- uses: event_versions
SELECT *
FROM event_versions
QUALIFY version_no = max(version_no) OVER (PARTITION BY row_id) AND NOT is_deleted
