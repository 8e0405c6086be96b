"""Corpus queries with production settings, over the `documents`, `labels` and `pages` tables in a directory."""

from __future__ import annotations

import os
import warnings
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from platterhouse.llm.bpe import BytePairCodec, encode_texts
from platterhouse.llm.jaccard import find_jaccard_components
from platterhouse.llm.mixing import mix_sources
from platterhouse.llm.pseudonyms import pseudonymize
from platterhouse.llm.quality import evaluate_quality
from platterhouse.llm.sharding import assign_hilbert_shards
from platterhouse.llm.toxicity import fit_toxicity, score_toxicity
from platterhouse.llm.url_filter import classify_urls, label_by_host_words, mine_rules
from platterhouse.llm.wrappers import extract_articles
from platterhouse.operators.rows import create_small_df

# Selects the 25% of documents whose labels are held out to evaluate the classifier.
HELD_OUT = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"

N_SHARDS = 24
MAX_EPOCHS = 1.25
TOKENIZER_FILE = "word_bpe_49k.json"

SECRET_SETTING = "spark.platterhouse.pseudonymSecret"
DEMO_SECRET = "public secret for trial runs"

# (host, path prefix, verdict)
LISTED_URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

# Hostname keywords that indicate gambling, adult content, drugs, spam or ads.
BLOCKED_HOST_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "adult",
    "porn",
    "xxx",
    "pills",
    "viagra",
    "spam",
    "ads",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out of training."""
    scored = with_toxicity(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return scored.selectExpr("doc_id", f"{HELD_OUT} AS held_out", "score", "predicted")


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a toxicity classifier on the labels that are not held out, then score all documents."""
    return score_toxicity(docs, fit_toxicity(docs, labels.filter(f"NOT {HELD_OUT}")))


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Assign each document a shard and slot. Shards have equal row counts and cluster by language, source and size."""
    metadata = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "lang",
        "source",
        "octet_length(coalesce(text, '')) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    sharded = assign_hilbert_shards(
        metadata, ["lang", "source", "size"], n_shards, ties=["text_crc32", "doc_id"]
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and epoch of a corpus-sized mixture, as uniform as `MAX_EPOCHS` allows."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), max_epochs=MAX_EPOCHS
    ).rows.select(
        "doc_id", "source", "n_tokens", "weight", "epoch", "block", "position"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    articles = extract_articles(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return articles.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return encode_texts(
        read_table(spark, data_dir, "documents"), load_codec(tokenizer_dir), decode=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def load_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the word tokenizer from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return BytePairCodec(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, with the number and kinds of PII values replaced."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymized = pseudonymize(docs, get_pseudonym_secret(spark))
    return pseudonymized.withColumn(
        "pseudonym_kinds", array_join("pseudonym_kinds", ",")
    )


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the secret from the Spark config. If it is unset, warn and fall back to the public demo secret."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        warnings.warn(
            f"{SECRET_SETTING} is not set, so anyone can undo these pseudonyms.",
            stacklevel=2,
        )
    return secret or DEMO_SECRET


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using five-word shingles and a Jaccard threshold of 0.8."""
    return find_jaccard_components(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed. The tables have no URL labels, so rules are mined from weak labels."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    static_rules = create_small_df(
        spark, LISTED_URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(
        pages, static_rules, mine_rules(label_by_host_words(pages, BLOCKED_HOST_WORDS))
    )
