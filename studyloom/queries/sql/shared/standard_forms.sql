-- Every raw form with the standard values that depend on it alone.
-- uses: wordings
SELECT *,
       coalesce(nullif(regexp_extract(study, '[0-9]+$'), ''), study) || '-' || patnum AS usubjid,
       coalesce(nullif(it_dsterm, 'NA'), nullif(othersp, 'NA')) AS dsterm,
       (
           SELECT arg_min(term_value, (tier_no, entry_no)) FROM wordings WHERE wording = it_dsdecod
       ) AS dsdecod,
       CASE WHEN year(collected_on) > 0 THEN strftime(collected_on, '%Y-%m-%d') END AS dsdtc,
       CASE WHEN year(happened_on) > 0 THEN strftime(happened_on, '%Y-%m-%d') END AS dsstdtc
FROM (
    SELECT *,
           try_strptime(regexp_extract(dsdtcol, '^\d\d?-\d\d?-\d{4}'), '%m-%d-%Y') AS collected_on,
           try_strptime(regexp_extract(it_dsstdat, '^\d\d?-\d\d?-\d{4}'), '%m-%d-%Y') AS happened_on
    FROM ds_raw
)
