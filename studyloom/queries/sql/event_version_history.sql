-- uses: event_versions
WITH compared AS (
    SELECT *,
           lead(valid_from) OVER history AS valid_to,
           COLUMNS('^(usubjid|actarm|ae.*|trtemfl)$')
               IS DISTINCT FROM lag(COLUMNS('^(usubjid|actarm|ae.*|trtemfl)$')) OVER history
               AS 'new_\1'
    FROM event_versions
    WINDOW history AS (PARTITION BY row_id ORDER BY version_no)
)
SELECT row_id, version_no, amendment_id, is_deleted, valid_from, valid_to,
       usubjid, actarm, aesoc, aeterm, aesev, aeser, trtemfl, aestdtc, aeendtc,
       if(version_no = 1, [], list_where(
           ['actarm', 'aeendtc', 'aeser', 'aesev', 'aesoc', 'aestdtc', 'aeterm', 'trtemfl',
            'usubjid'],
           [new_actarm, new_aeendtc, new_aeser, new_aesev, new_aesoc, new_aestdtc, new_aeterm,
            new_trtemfl, new_usubjid]
       )) AS changed_columns
FROM compared
