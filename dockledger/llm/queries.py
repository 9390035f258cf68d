"""Report queries that run the operators on full tables stored at ``<folder>/<name>.parquet``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from dockledger.llm import bpe
from dockledger.llm.credentials import CREDENTIAL_PATTERNS, find_secrets
from dockledger.llm.embeddings import find_near_duplicate_vectors
from dockledger.llm.language_model import score_texts
from dockledger.llm.mixing import SourceMix, cycle_weights
from dockledger.llm.rows import in_fold
from dockledger.llm.simhash import find_near_duplicate_groups
from dockledger.llm.substrings import remove_repeated_passages
from dockledger.llm.toxicity import THRESHOLD, ToxicityModel
from dockledger.llm.urls import Rule, classify_urls
from dockledger.llm.words import word_count

SOURCE_WEIGHTS = cycle_weights(5, 2, 1)
RANK_FILE = "byte_bpe_50k.tiktoken"
URL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_default_ranks(tokenizer_folder: str | None = None) -> dict[bytes, int]:
    """Load BPE ranks from `RANK_FILE` in ``tokenizer_folder``, by default ``$TOKENIZER_DIR``."""
    return bpe.read_ranks(
        f"{tokenizer_folder or os.environ['TOKENIZER_DIR']}/{RANK_FILE}"
    )


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a toxicity model, excluding both the texts and the labels of the held-out third."""
    is_training = ~_is_toxicity_held_out()
    return ToxicityModel.fit(documents.filter(is_training), labels.filter(is_training))


def select_training_labels(labels: DataFrame) -> DataFrame:
    """Return the training labels, excluding the third held out to evaluate toxicity models."""
    return labels.filter(~_is_toxicity_held_out())


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each text with a hidden Markov model trained on four fifths of the corpus."""
    return score_texts(read_table(spark, folder, "documents"), in_fold("doc_id", 5, 1))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's token count, with digests of its token ids and decoded bytes."""
    ranks = load_default_ranks()
    encoded = bpe.encode(read_table(spark, folder, "documents"), ranks)
    return bpe.decode(encoded, ranks).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages seen in earlier documents; report word counts and a retained-text digest."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, its group and its keep flag."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count for a mix the same size as the corpus."""
    documents = read_table(spark, folder, "documents")
    doc_sizes = documents.select("doc_id", "source", word_count("text").alias("size"))
    return SourceMix(doc_sizes, SOURCE_WEIGHTS, size="size").usage().drop("source")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest of high-confidence findings, plus all spans."""
    strong_kinds = [pattern.name for pattern in CREDENTIAL_PATTERNS if pattern.strong]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_secrets(documents, whole_assignments=True).select(
        "doc_id",
        *(
            size(filter_by_kind(name)).cast("long").alias(f"n_{name}")
            for name in strong_kinds
        ),
        sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    documents = read_table(spark, folder, "documents")
    model = fit_toxicity(documents, read_table(spark, folder, "labels"))
    return model.score(documents).select(
        "doc_id",
        _is_toxicity_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to a model trained on them."""
    return classify_urls(read_table(spark, folder, "pages"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_chance"
    )


def _is_toxicity_held_out() -> Column:
    return in_fold("doc_id", 3, 1)
