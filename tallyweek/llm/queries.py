"""Queries that run each corpus operator with production settings on a full table in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, coalesce, col, length, lit, sha2, size

from tallyweek.llm import pieces, warc
from tallyweek.llm.decontamination import find_leaks, split_items
from tallyweek.llm.jaccard_join import jaccard_classes
from tallyweek.llm.language_id import fit_language_model, identify_languages
from tallyweek.llm.line_dedup import remove_repeated_runs
from tallyweek.llm.piece_model import load_model
from tallyweek.llm.quality import fit_quality, score_quality, sample_trusted_documents
from tallyweek.llm.substring_dedup import remove_repeated_substrings
from tallyweek.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tallyweek.llm.training import in_fold
from tallyweek.llm.voronoi_search import quantize, top_inner_products
from tallyweek.storage.workspace import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.5
# The held-out fold for each trained model, as arguments to ``in_fold``.
_LANGUAGE_FOLD = (3, 1)
_TOXICITY_FOLD = (4, 2)
_QUALITY_FOLD = (3, 1)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items, and their maximum score and overlaps."""
    leaks = find_leaks(
        read(spark, data_dir, "documents"),
        split_items(read(spark, data_dir, "benchmark")),
    )
    metrics = ("score", "question_overlap", "answer_overlap")
    max_metrics = [
        coalesce(array_max(f"leaks.{name}"), lit(0.0)).alias(name) for name in metrics
    ]
    return leaks.select(
        "doc_id", "contaminated", col("leaks.item_id").alias("item_ids"), *max_metrics
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return per-document removal counts and a hash of the remainder."""
    return remove_repeated_substrings(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back, and return each record's metadata."""
    archive_dir = new_scratch_path(spark, "archive")
    warc.write_archive(
        read(spark, data_dir, "pages"), archive_dir, captured_at=datetime.now(UTC)
    )
    records = warc.read_archive(spark, archive_dir)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of at least three lines or 50 words from each text, and count the lines removed."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_runs(documents, count_column="n_lines_removed")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count at a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_classes(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from training."""
    documents = read(spark, data_dir, "documents")
    held_out = in_fold(*_LANGUAGE_FOLD)
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model, holding out one quarter of the labels."""
    labels = read(spark, data_dir, "labels").filter(~in_fold(*_TOXICITY_FOLD))
    return fit_toxicity(read(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label, and supporting labelled examples."""
    scored = score_toxicity(
        read(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        in_fold(*_TOXICITY_FOLD).alias("held_out"),
        "score",
        predicted,
        "evidence",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every hundredth vector by fixed-point inner product."""
    vectors = quantize(read(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors)


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document with SentencePiece and report whether the tokens decode to the original text."""
    tokens = pieces.encode(
        read(spark, data_dir, "documents"), load_model(spark, PIECE_MODEL), verify=True
    )
    return tokens.select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        "round_trip",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on positive and unlabelled documents, holding out one third."""
    documents = read(spark, data_dir, "documents")
    held_out = in_fold(*_QUALITY_FOLD)
    training = documents.filter(~held_out)
    trusted = sample_trusted_documents(
        training, read(spark, data_dir, "labels").filter("quality = 1")
    )
    scored = score_quality(documents, fit_quality(trusted, training))
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
