-- uses: answers
SELECT * FROM answers
