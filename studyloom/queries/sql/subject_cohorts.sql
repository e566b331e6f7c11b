-- uses: cohort_members, standing_cohorts
SELECT *,
       row_number() OVER (PARTITION BY target_column ORDER BY first_row_id) AS list_no,
       count(*) OVER (PARTITION BY target_column) AS n_subjects
FROM cohort_members
SEMI JOIN standing_cohorts USING (target_column, filter_value)
