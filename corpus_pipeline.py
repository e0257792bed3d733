"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the tables ``documents``, ``labels``
and ``benchmark``. All stages but the last preserve the input columns. A row with null text passes every
filter and gets no tokens. Rows with null or duplicate ids are filtered on their text like any other row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tallyweek.llm import pieces
from tallyweek.llm.cli import run_query_cli
from tallyweek.llm.decontamination import drop_contaminated, split_items
from tallyweek.llm.jaccard_join import drop_near_duplicates
from tallyweek.llm.line_dedup import remove_repeated_runs
from tallyweek.llm.piece_model import load_model
from tallyweek.llm.queries import (
    PIECE_MODEL,
    TOXICITY_THRESHOLD,
    read,
    train_toxicity_model,
)
from tallyweek.llm.toxicity import drop_toxic
from tallyweek.storage.workspace import materialize, materialize_steps


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a nearest-neighbour vote over the labelled examples."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate spans of at least three lines or 50 words, keeping the first. Drop documents left empty."""
    return remove_repeated_runs(docs, length_column="n_chars", drop_emptied=True)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, split_items(read(spark, sf_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and check whether its text round-trips through decoding."""
    return pieces.encode(docs, load_model(spark, PIECE_MODEL), verify=True).withColumn(
        "n_tokens", size("token_ids")
    )


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the tokens of the documents that pass all stages. Each stage reads the previous one's Parquet output."""

    def run_stages() -> DataFrame:
        docs = read(spark, sf_dir, "documents")
        for name, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_steps(spark, run_stages, "tokens")


if __name__ == "__main__":
    raise SystemExit(run_query_cli(run))
