"""Quality filtering with repetition rules and a hashed n-gram likelihood ratio, using built-in Spark functions.

One scan fits two multinomials over hashed n-grams: one for trusted documents and one for the whole raw corpus (Xie et
al., "Data Selection for Language Models via Importance Resampling", 2023). A second scan scores each document
independently. Only bucket counts are shuffled.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswatch.llm.corpus import WORD_PATTERN, text_or_empty, split_words
from presswatch.llm.expressions import bind_once, array_sum, with_struct_fields

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SYMBOLS = "[#*$%&|<>]"

_REPEAT_WINDOW = 8
# Word unigrams, word bigrams and two-character word suffixes each have their own range of buckets.
_N_FEATURE_FAMILIES = 3


def _combine_at_offset(
    items: Column, offset: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each array element with the element `offset` positions after it."""

    def combine_pairs(array: Column) -> Column:
        n_pairs = F.greatest(F.size(array) - offset, F.lit(0))
        return F.zip_with(
            F.slice(array, 1, n_pairs), F.slice(array, offset + 1, n_pairs), combine
        )

    return bind_once(items, combine_pairs)


def _hash_pair(first: Column, second: Column) -> Column:
    return F.xxhash64(first, second)


def _ngram_buckets(words: Column, n_buckets: int) -> Column:
    def hash_to_bucket(family: int, *parts: Column) -> Column:
        return F.pmod(F.hash(*parts), n_buckets) + family * n_buckets

    return F.concat(
        F.transform(words, lambda word: hash_to_bucket(0, word)),
        _combine_at_offset(
            words, 1, lambda first, second: hash_to_bucket(1, first, second)
        ),
        F.transform(words, lambda word: hash_to_bucket(2, F.substring(word, -2, 2))),
    )


def fit_log_ratios(
    documents: DataFrame,
    trusted_ids: DataFrame,
    n_buckets: int = 8192,
    smoothing: float = 2.0,
    max_trusted: int = 200_000,
) -> list[float]:
    """Return the log ratio of each bucket's probability in trusted documents to its probability in all documents.

    Raw counts cover every document. Trusted documents are identified by `trusted_ids.doc_id`; only the `max_trusted`
    ids with the lowest hash are used, which bounds the broadcast size. Raw counts are scaled to the trusted total
    before `smoothing` is added to both, so an unseen bucket is neutral. If there is no trusted text, all log ratios
    are 0.
    """
    sampled_ids = (
        trusted_ids.select("doc_id")
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_trusted)
    )
    ngrams = bind_once(
        split_words(text_or_empty()), lambda words: _ngram_buckets(words, n_buckets)
    )
    bucket_counts = (
        documents.select("doc_id", "text")
        .join(
            F.broadcast(sampled_ids.withColumn("is_trusted", F.lit(True))),
            "doc_id",
            "left",
        )
        .select("is_trusted", F.explode(ngrams).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("is_trusted").alias("trusted"), F.count("*").alias("raw"))
        .collect()
    )
    scale = sum(row.trusted for row in bucket_counts) / max(
        sum(row.raw for row in bucket_counts), 1
    )
    log_ratios = [0.0] * (_N_FEATURE_FAMILIES * n_buckets)
    for bucket, trusted_count, raw_count in bucket_counts:
        log_ratios[bucket] = round(
            math.log((trusted_count + smoothing) / (raw_count * scale + smoothing)), 4
        )
    return log_ratios


def _sliding_windows(
    items: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of eight elements to one value by doubling the window size three times."""
    for offset in (1, 2, 4):
        items = _combine_at_offset(items, offset, combine)
    return items


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate windows. Window strings are built only if two window hashes match."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["words"].isin(
                F.get(sorted_windows, index - 1)["words"],
                F.get(sorted_windows, index + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    window_texts = _sliding_windows(
        words, lambda first, second: F.concat_ws(" ", first, second)
    )
    indexed_windows = F.transform(
        window_texts,
        lambda window, index: F.struct(window.alias("words"), index.alias("start")),
    )
    starts = bind_once(F.sort_array(indexed_windows), find_duplicate_starts)
    increments = _combine_at_offset(
        starts,
        1,
        lambda start, next_start: F.least(next_start - start, F.lit(_REPEAT_WINDOW)),
    )
    n_covered = bind_once(
        increments,
        lambda steps: F.when(
            F.size(steps) > 0, array_sum(steps) + _REPEAT_WINDOW
        ).otherwise(0),
    )
    may_repeat = bind_once(
        _sliding_windows(words, _hash_pair),
        lambda hashes: F.size(F.array_distinct(hashes)) < F.size(hashes),
    )
    return F.when(may_repeat, n_covered).otherwise(0)


def _rule_counts(text: Column, words: Column) -> Column:
    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_dup_lines": bind_once(
            nonblank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def evaluate_quality(
    documents: DataFrame, log_ratios: Sequence[float], threshold: float = -0.35
) -> DataFrame:
    """Add rule counts, `log_ratio`, and the `base_failed` and `kept` flags to every row.

    The counts are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (lines that contain a word and duplicate an
    earlier line) and `n_repeat_words` (words in 8-word windows that occur more than once). A text fails the base rules
    if it has fewer than 20 words or more than 30% of them are repeated. `log_ratio` is the mean of `log_ratios` over
    the text's n-grams, and a text is kept if it passes the rules and that mean is at least `threshold`. Null or empty
    text gets 0 for every metric and fails.
    """
    # Spark constant-folds this into an array literal, which avoids a join and a re-aggregation.
    ratio_lookup = F.from_json(
        F.lit(json.dumps(list(log_ratios), separators=(",", ":"))), "array<double>"
    )

    def compute_mean_log_ratio(ngrams: Column) -> Column:
        total = F.aggregate(
            ngrams, F.lit(0.0), lambda acc, bucket: acc + F.get(ratio_lookup, bucket)
        )
        return total / F.greatest(F.size(ngrams), F.lit(1))

    def compute_metrics(words: Column) -> Column:
        log_ratio = bind_once(
            _ngram_buckets(words, len(log_ratios) // _N_FEATURE_FAMILIES),
            compute_mean_log_ratio,
        )
        return _rule_counts(text_or_empty(), words).withField("log_ratio", log_ratio)

    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | is_repetitive
    return with_struct_fields(
        documents.drop("base_failed", "kept"),
        bind_once(split_words(text_or_empty()), compute_metrics),
    ).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("log_ratio") >= threshold),
        }
    )
