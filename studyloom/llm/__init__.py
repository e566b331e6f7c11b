"""Prepare text corpora for language model training.

Every operator takes a DataFrame of documents with ``doc_id`` (an integer) and ``text``.

- Scoring and filtering: ``quality_classifier``, ``quality_rules``, ``language_id``, ``credentials``.
- Near-duplicate detection: ``simhash``, ``spot_signatures``.
- Tokenisation: ``token_counts``, ``token_files``, ``packing``, ``piece_sampling``.

All operators follow these conventions; see their docstrings for output details. Null text is
treated as an empty string. Texts are never truncated. Null and duplicate ids are allowed, and each
input row is a separate document. Empty input produces empty output. Added columns replace input
columns of the same name, and all other input columns pass through unchanged.
"""
