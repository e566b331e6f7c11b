-- uses: subject_level
SELECT * FROM subject_level
