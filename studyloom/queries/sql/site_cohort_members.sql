-- uses: cohort_members, standing_cohorts
SELECT target_column, filter_value, studyid, siteid,
       row_number() OVER (
           PARTITION BY target_column, filter_value, studyid, siteid ORDER BY first_row_id
       ) AS list_no,
       usubjid
FROM cohort_members
JOIN standing_cohorts USING (target_column, filter_value)
JOIN dm USING (usubjid)
