-- uses: disposition, report, top_terms
WITH severities AS (
    SELECT DISTINCT actarm, aesev FROM adae WHERE trtemfl = 'Y' AND aesev IS NOT NULL
)
SELECT 1 AS step_no, 'build_disposition' AS output_name, count(*) AS n_rows, 1 AS attempt
FROM disposition
UNION ALL SELECT 2, 'build_subject_level', count(*), 1 FROM dm
UNION ALL SELECT 3, 'teae_summary', count(*), 2 FROM report
UNION ALL SELECT 4, 'severity_distribution', count(*), 2 FROM severities
UNION ALL SELECT 5, 'top_terms_with_ci', count(*), 2 FROM top_terms
UNION ALL SELECT 6, 'answer_questions', count(*), 2 FROM questions
