"""Prepare text corpora for language-model training: filter, deduplicate, redact, mix, tokenise and search.

Operators read a table with `doc_id` and `text`, and handle edge cases consistently:

- Null text is treated as an empty string, texts are never truncated, and an empty table gives an empty result.
- Row-level operators return one row per input row, regardless of its `doc_id`.
- Cross-document operators return results per distinct `doc_id`; see `corpus.deduplicate_by_id`.
- Extra columns never affect the result. Any with the same name as an output column is overwritten.

Nothing else in presswatch depends on this subpackage.
"""
