-- uses: answers
SELECT * EXCLUDE (first_ids, has_more) FROM answers
