-- Every entry of the three terminology tiers.
SELECT collected_value AS wording, term_value, 'collected' AS tier, 1 AS tier_no, entry_no
FROM study_ct
UNION ALL
SELECT term_synonyms, term_value, 'synonym', 2, entry_no FROM study_ct
UNION ALL
SELECT collected_value, term_value, 'manual', 3, entry_no FROM manual_map
