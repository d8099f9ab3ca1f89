"""Queries that run each corpus operator on a full table with production settings and report per-document results."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch.llm import (
    language,
    mixing,
    pii,
    quality,
    repeats,
    secret_scan,
    token_files,
    top_k,
    word_table,
)
from presswatch.llm.corpus import read_corpus_table
from presswatch.llm.jaccard import JaccardJoin
from presswatch.llm.pii_examples import generate_annotated_examples
from presswatch.llm.vocabularies import resolve_tokenizer_path
from presswatch.sources.scratch import scratch_path

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_REPEATS = 2
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def _span_report(
    spans_df: DataFrame, column: str, base_kinds: Collection[str]
) -> DataFrame:
    """Return counts and a digest of the base-pattern spans, plus all spans formatted as `kind:start:end,...`."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(column, lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col(column)).alias("spans"),
    )


def plan_mix(documents: DataFrame) -> DataFrame:
    """Plan the production mix: cyclic source weights 3, 1, 2, a budget of 150% of all words, at most 2x upsampling."""
    return mixing.mix_sources(
        documents,
        mixing.cyclic_weights(documents, SOURCE_WEIGHTS),
        MIX_SHARE,
        MAX_REPEATS,
    )


def evaluate_quality_from_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Evaluate document quality, using the documents labelled `quality = 1` as the trusted set."""
    return quality.evaluate_quality(
        documents, quality.fit_log_ratios(documents, labels.filter("quality = 1"))
    )


def tokenize_round_trip(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Encode and decode each document with the word tokenizer; return `packed` ids, token count and two digests."""
    path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_folder)
    encoded_df = word_table.encode_documents(documents, path).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(packed, 256) AS ids_sha256",
        "packed",
        "ids",
    )
    decoded_df = word_table.decode_documents(encoded_df, path)
    return decoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages of at least 100 bytes, keeping the first occurrence, and report removals per document."""
    deduplicated_df = repeats.remove_repeats(
        read_corpus_table(spark, folder, "documents"), min_length=100
    )
    return deduplicated_df.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_shard_contents(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write the corpus to temporary token shards, read them back, and report each document's offset and checksum."""
    documents = read_corpus_table(spark, folder, "documents")
    shards_path = scratch_path(spark)
    token_files.write_token_shards(
        documents,
        shards_path,
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_folder),
        end_id=0,
    )
    shards_df = token_files.read_token_shards(spark, shards_path)
    return shards_df.selectExpr(
        "doc_id", "start", "bigint(size(ids)) AS n_tokens", "crc32(packed) AS ids_crc32"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five vectors by inner product for every fiftieth id, after quantising to steps of 1/256."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantise(F.col("embedding"), 256).alias("vector")
    )
    return top_k.search_top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the production mix takes from each document."""
    mix = plan_mix(read_corpus_table(spark, folder, "documents"))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report the credentials detected in each document."""
    spans_df = secret_scan.find_secrets(read_corpus_table(spark, folder, "documents"))
    return _span_report(spans_df, "secrets", secret_scan.BASE_PATTERNS)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return JaccardJoin().components(read_corpus_table(spark, folder, "documents"))


def word_bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count from the word tokenizer, with digests of its token ids and decoded text."""
    return tokenize_round_trip(
        read_corpus_table(spark, folder, "documents"), tokenizer_folder
    ).drop("packed")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII detected in each document."""
    spans_df = pii.find_pii(
        read_corpus_table(spark, folder, "documents"),
        pii.fit_tagger(generate_annotated_examples(spark)),
    )
    return _span_report(spans_df, "pii", pii.BASE_RULES)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's rule counts, log-likelihood ratio, and whether it passes the quality filter."""
    scored_df = evaluate_quality_from_labels(
        read_corpus_table(spark, folder, "documents"),
        read_corpus_table(spark, folder, "labels"),
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "log_ratio"
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents, flagged `held_out`, are excluded from training."""
    documents = read_corpus_table(spark, folder, "documents").select(
        "doc_id", "text", "lang"
    )
    split_df = documents.withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    )
    model = language.fit_language_model(split_df.filter("NOT held_out"))
    return language.identify_languages(split_df, model, keep=("doc_id", "held_out"))
