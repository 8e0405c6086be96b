"""Corpus preprocessing pipeline: toxicity filtering, near-deduplication, PII masking, source mixing, tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages process full texts of any length, accept nulls in every column, ignore columns outside the document schema,
and return empty output for empty input. Duplicate rows are handled identically until deduplication keeps only one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from platterhouse.llm import queries
from platterhouse.llm.bpe import encode_texts
from platterhouse.llm.jaccard import drop_near_duplicates
from platterhouse.llm.mixing import mix_sources
from platterhouse.llm.pseudonyms import pseudonymize
from platterhouse.storage.scratch import new_scratch_path, short_lived_scratch

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents classified as toxic. Null and empty texts are scored like non-toxic ones."""
    scored = queries.with_toxicity(
        docs.select(*DOCUMENT_COLUMNS), queries.read_table(spark, sf_dir, "labels")
    )
    return scored.filter("predicted = 0").select(*DOCUMENT_COLUMNS)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster. Texts without words never count as duplicates."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize PII in all documents and recompute `n_chars` where the text changed."""
    masked = pseudonymize(
        docs.select(*DOCUMENT_COLUMNS), queries.get_pseudonym_secret(spark)
    )
    return masked.withColumn(
        "n_chars", expr("if(n_pseudonyms > 0, length(text), n_chars)")
    ).select(*DOCUMENT_COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to balance sources within the same token budget. Upsampled documents appear once per epoch.

    Rows are returned in mixture order: block by block, with sources evenly interleaved.
    """
    mixture = mix_sources(docs.select(*DOCUMENT_COLUMNS), max_epochs=queries.MAX_EPOCHS)
    return mixture.rows.orderBy(
        "position", "source", "epoch", "block", "doc_id"
    ).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count and SHA-256 of the decoded text. A null text has no tokens."""
    return encode_texts(docs, queries.load_codec(), decode=True).selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("pii", hide_personal_data),
    ("mixing", mix),
    ("bpe", tokenize),
]

# Stages whose output must stay in mixture order.
_ORDERED_STAGES = frozenset({"mixing", "bpe"})


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet in the shared scratch directory.

    Tokenized rows are returned in mixture order.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with short_lived_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = (
            _read_in_write_order(spark, path)
            if name in _ORDERED_STAGES
            else spark.read.parquet(path)
        )
    return docs


def _read_in_write_order(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet rows in the order they were written. By default, Spark reads the largest files first."""
    part_index = expr("int(regexp_extract(_metadata.file_name, '^part-([0-9]+)', 1))")
    return spark.read.parquet(path).orderBy(
        part_index, "_metadata.file_name", "_metadata.row_index"
    )
