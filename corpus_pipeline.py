"""Pipeline stages that turn raw documents into token ids for a training corpus, and a function that runs them.

Each stage takes the session, the output of the previous stage, and the source table directory. All stages but the
last preserve their input columns, including extra columns of any name. Nulls in any column pass through, null text
is treated as empty, text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from keyloom.llm import bpe
from keyloom.llm.decontamination import drop_contaminated_documents
from keyloom.llm.jobs import load_corpus_ranks, train_corpus_toxicity_model
from keyloom.llm.line_templates import drop_template_lines
from keyloom.llm.simhash import without_near_duplicates
from keyloom.llm.tables import read_corpus_table
from keyloom.llm.toxicity import drop_toxic_documents
from keyloom.plans.lineage import Snapshot


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled source documents.

    Duplicate rows are treated identically.
    """
    return drop_toxic_documents(docs, train_corpus_toxicity_model(spark, sf_dir))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines from all but the first document that contains them, and recompute ``n_chars``.

    Keeping the first occurrence leaves one of a group of near-duplicates intact for the next stage. Documents with no
    remaining lines are dropped. Duplicate rows are treated identically.
    """
    return drop_template_lines(docs, keep_first=True).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, the one with the lowest ``doc_id``. All texts without words form one group."""
    return without_near_duplicates(docs, shingle_length=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Duplicate rows are treated identically."""
    return drop_contaminated_documents(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``packed_ids`` and the SHA-256 of the decoded text for each row."""
    return bpe.round_trip(docs, load_corpus_ranks(spark)).selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "packed_ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is materialized as Parquet and deleted once the next is written."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_snapshot = None
    for _, stage in STAGES:
        snapshot = Snapshot.of(stage, spark, docs, sf_dir)
        if previous_snapshot:
            previous_snapshot.discard()
        docs, previous_snapshot = snapshot.rows, snapshot
    return docs
