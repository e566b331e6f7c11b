-- uses: routed_questions
SELECT matched_keyword, target_column, filter_value,
       count(*) AS n_questions,
       count(reviewed_column || reviewed_value) AS n_reviewed,
       count(*) FILTER (reviewed_column = target_column AND reviewed_value = filter_value)
           AS n_agreed,
       n_agreed / nullif(n_reviewed, 0) AS agreement
FROM routed_questions
GROUP BY matched_keyword, target_column, filter_value
