"""From raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Each stage takes the session, the documents that the stage before it left, and the folder of the
corpus. Its result is written to shared storage as Parquet before the next one reads it.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from dockledger.llm import bpe
from dockledger.llm.credentials import redact_secrets
from dockledger.llm.mixing import SourceMix
from dockledger.llm.queries import (
    SOURCE_WEIGHTS,
    load_default_ranks,
    read_table,
    select_training_labels,
)
from dockledger.llm.simhash import drop_near_duplicates
from dockledger.llm.toxicity import ToxicityModel
from dockledger.session import build_session
from dockledger.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity model on all input documents and drop those classified as toxic."""
    labels = select_training_labels(read_table(spark, sf_dir, "labels"))
    return ToxicityModel.fit(docs, labels).drop_toxic(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with SimHash, keeping the lowest id in each near-duplicate group."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets and related credential parts with a marker, without dropping documents."""
    return _recompute_char_counts(redact_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents to match the target source weights."""
    return _recompute_char_counts(SourceMix(docs, SOURCE_WEIGHTS).documents())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids`` and record whether the encoding round-trips."""
    encoded = bpe.encode_and_verify(docs, load_default_ranks())
    return encoded.withColumn("n_tokens", size("ids").cast("long")).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", redact),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


if __name__ == "__main__":
    main()
