"""From raw documents to a tokenised training mix: filter, de-duplicate, scrub, mix and encode.

Every stage takes the Spark session, the previous stage's output, and the source table directory. All but the last
preserve their input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch.llm import queries
from presswatch.llm.corpus import deduplicate_by_id, quoted, read_corpus_table
from presswatch.llm.jaccard import JaccardJoin
from presswatch.llm.pii import fit_tagger, redact_pii
from presswatch.llm.pii_examples import generate_annotated_examples
from presswatch.llm.staging import materialise
from presswatch.operators.joins import Lookup
from presswatch.session import build_session, configure_session
from presswatch.sources.scratch import scratch_path, scratch_scope


def _wrap_documents(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` and nest the full row in a `document` struct to avoid name collisions with operator output."""
    return docs.select(*columns, F.struct(*map(quoted, docs.columns)).alias("document"))


def _explode_copies(wrapped: DataFrame) -> DataFrame:
    return wrapped.select(
        F.inline(F.array_repeat("document", F.col("copies").cast("int")))
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules and resemble the trusted set. Null and empty texts are dropped."""
    scored = queries.evaluate_quality_from_labels(
        _wrap_documents(docs, "doc_id", "text"),
        read_corpus_table(spark, sf_dir, "labels"),
    )
    return scored.filter("kept").select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Rows with a null id are dropped."""
    configure_session(spark)
    deduped = deduplicate_by_id(_wrap_documents(docs, "doc_id", "text"))
    duplicate_ids = (
        JaccardJoin()
        .components(deduped)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return (
        Lookup(duplicate_ids, ["doc_id"]).attach(deduped, "anti").select("document.*")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update `n_chars`. No documents are dropped."""
    redacted = redact_pii(
        _wrap_documents(docs, "text"), fit_tagger(generate_annotated_examples(spark))
    )
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.when(F.size("pii") > 0, F.length("text")).otherwise(
            F.col("document.n_chars")
        )
        document = document.withField("n_chars", length)
    return redacted.select(document.alias("document")).select("document.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the mix weights. Each appears zero, one or two times and keeps its original id."""
    configure_session(spark)
    deduped = deduplicate_by_id(_wrap_documents(docs, "doc_id", "text", "source"))
    return _explode_copies(
        Lookup(queries.plan_mix(deduped).select("doc_id", "copies"), ["doc_id"]).attach(
            deduped
        )
    )


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids `packed` as 32-bit integers, their count, and digests of the ids and decoded text.

    A repeated document is encoded only once.
    """
    configure_session(spark)
    copy_counts = Lookup(
        docs.groupBy("doc_id").agg(F.count("*").alias("copies")), ["doc_id"]
    )
    return _explode_copies(
        copy_counts.attach(_wrap_documents(queries.tokenize_round_trip(docs), "doc_id"))
    )


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mix", mix_to_weights),
    ("tokens", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each stage's output in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        output_path = scratch_path(spark)
        with scratch_scope(spark):
            docs = materialise(apply_stage(spark, docs, sf_dir), output_path)
    return docs


def main() -> None:
    """Run the pipeline from the command line or `spark-submit`."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder with the tables documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded mix as Parquet")
    args = parser.parse_args()
    run(build_session("presswatch corpus pipeline"), args.source).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
