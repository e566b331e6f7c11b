-- Every question with the filter of its first keyword, or the fallback.
-- uses: keywords
SELECT q.*,
       keyword AS matched_keyword,
       coalesce(target_column, 'AESEV') AS target_column,
       coalesce(filter_value, 'MODERATE') AS filter_value
FROM questions AS q
LEFT JOIN keywords ON contains(lower(question), keyword)
QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY priority) = 1
