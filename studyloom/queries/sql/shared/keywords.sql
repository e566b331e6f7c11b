-- The routing keywords in order of priority.
SELECT *
FROM (
    VALUES
        (1, 'mild', 'AESEV', 'MILD'),
        (2, 'moderate', 'AESEV', 'MODERATE'),
        (3, 'severe', 'AESEV', 'SEVERE'),
        (4, 'severity', 'AESEV', 'MODERATE'),
        (5, 'intense', 'AESEV', 'MODERATE'),
        (6, 'intensity', 'AESEV', 'MODERATE'),
        (7, 'cardiac', 'AESOC', 'CARDIAC DISORDERS'),
        (8, 'heart', 'AESOC', 'CARDIAC DISORDERS'),
        (9, 'skin', 'AESOC', 'SKIN AND SUBCUTANEOUS TISSUE DISORDERS'),
        (10, 'derma', 'AESOC', 'SKIN AND SUBCUTANEOUS TISSUE DISORDERS'),
        (11, 'nervous', 'AESOC', 'NERVOUS SYSTEM DISORDERS'),
        (12, 'neuro', 'AESOC', 'NERVOUS SYSTEM DISORDERS'),
        (13, 'gastro', 'AESOC', 'GASTROINTESTINAL DISORDERS'),
        (14, 'stomach', 'AESOC', 'GASTROINTESTINAL DISORDERS'),
        (15, 'gut', 'AESOC', 'GASTROINTESTINAL DISORDERS'),
        (16, 'general', 'AESOC', 'GENERAL DISORDERS AND ADMINISTRATION SITE CONDITIONS'),
        (17, 'administration site', 'AESOC',
            'GENERAL DISORDERS AND ADMINISTRATION SITE CONDITIONS'),
        (18, 'headache', 'AETERM', 'HEADACHE'),
        (19, 'nausea', 'AETERM', 'NAUSEA'),
        (20, 'dizziness', 'AETERM', 'DIZZINESS'),
        (21, 'pruritus', 'AETERM', 'PRURITUS'),
        (22, 'erythema', 'AETERM', 'ERYTHEMA'),
        (23, 'diarrhoea', 'AETERM', 'DIARRHOEA'),
        (24, 'diarrhea', 'AETERM', 'DIARRHOEA'),
        (25, 'vomiting', 'AETERM', 'VOMITING'),
        (26, 'fatigue', 'AETERM', 'FATIGUE'),
        (27, 'rash', 'AETERM', 'RASH')
) AS listed (priority, keyword, target_column, filter_value)
