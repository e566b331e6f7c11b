-- Every question with its cohort's size and first five subjects.
-- uses: routed_questions, cohort_members
WITH cohorts AS (
    SELECT target_column,
           filter_value,
           count(*) AS n,
           list(usubjid ORDER BY first_row_id)[1:5] AS ids
    FROM cohort_members
    WHERE usubjid NOT IN ('', 'NA')
    GROUP BY target_column, filter_value
)
SELECT question_id, matched_keyword, target_column, filter_value,
       coalesce(n, 0) AS n_subjects,
       coalesce(ids, []) AS first_ids,
       coalesce(n, 0) > 5 AS has_more
FROM routed_questions
LEFT JOIN cohorts USING (target_column, filter_value)
