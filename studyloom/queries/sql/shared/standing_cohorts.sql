-- The cohorts listed for every data cut.
SELECT *
FROM (
    VALUES ('AESEV', 'MODERATE'), ('AETERM', 'DIZZINESS'), ('AESOC', 'CARDIAC DISORDERS')
) AS listed (target_column, filter_value)
