-- uses: timed_doses, signs_of_life
WITH loads AS (
    SELECT usubjid,
           unnest([1, 2, 3]) AS load_no,
           unnest(['2023-07-01', '2024-07-01', 'infinity']::TIMESTAMP[]) AS cut_off
    FROM dm
),
states AS (
    SELECT usubjid,
           load_no,
           (
               SELECT first(struct_pack(trtsdtm, trtstmf) ORDER BY trtsdtm NULLS LAST, row_id)
               FROM timed_doses AS d
               WHERE d.usubjid = loads.usubjid AND received_at < cut_off
           ) AS dose,
           (
               SELECT max(seen_on)
               FROM signs_of_life AS s
               WHERE s.usubjid = loads.usubjid AND received_at < cut_off
           ) AS lstavldt
    FROM loads
),
compared AS (
    SELECT usubjid, load_no, dose.trtsdtm, dose.trtstmf, lstavldt,
           (dose.trtsdtm, dose.trtstmf, lstavldt) IS DISTINCT FROM
               lag((dose.trtsdtm, dose.trtstmf, lstavldt))
                   OVER (PARTITION BY usubjid ORDER BY load_no)
               AS has_changed
    FROM states
)
SELECT usubjid, trtsdtm, trtstmf, lstavldt,
       max(if(has_changed, load_no, 1)) OVER (PARTITION BY usubjid) AS changed_in_load
FROM compared
QUALIFY load_no = 3
