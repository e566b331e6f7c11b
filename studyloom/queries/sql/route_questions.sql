-- uses: routed_questions
SELECT question_id, matched_keyword, target_column, filter_value,
       printf('{"target_column":"%s","filter_value":"%s"}', target_column, filter_value)
           AS spec_json
FROM routed_questions
