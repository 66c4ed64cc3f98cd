"""Corpus preprocessing for language model training.

- ``language_id``, ``licenses`` and ``secret_scan`` detect languages, licenses and secrets.
- ``exact_dedup``, ``jaccard_join``, ``substring_dedup`` and ``fingerprints`` find duplicate and overlapping text.
- ``mixing`` rebalances sources to their target weights.
- ``bpe`` and ``token_counts`` tokenize text.
- ``queries`` provides predefined queries over a directory of Parquet tables.

Each operator takes a DataFrame with a ``text`` column, plus an integer ``doc_id`` if it compares documents. It returns
every input row with its output columns added, overwriting input columns of the same name. Other columns pass through
unchanged, regardless of name or contents. Empty input produces an empty result with the same output schema.
"""
