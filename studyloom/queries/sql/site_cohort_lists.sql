-- uses: cohort_members, standing_cohorts
WITH candidates AS (
    SELECT studyid, siteid, usubjid,
           unnest((SELECT list(standing_cohorts) FROM standing_cohorts), recursive := true)
    FROM dm
),
lists AS (
    SELECT target_column, filter_value, studyid, siteid,
           count(first_row_id) AS n_subjects,
           coalesce(list(usubjid ORDER BY first_row_id) FILTER (first_row_id IS NOT NULL), [])
               AS subject_ids
    FROM candidates
    LEFT JOIN cohort_members USING (target_column, filter_value, usubjid)
    GROUP BY target_column, filter_value, studyid, siteid
)
SELECT *,
       concat(array_to_string(subject_ids[1:5], ', '), if(n_subjects > 5, '...', '')) AS preview
FROM lists
