"""Jobs that take ``(spark, data_dir)`` and run a corpus operator on its source table with default settings."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from keyloom.errors import KeyloomError
from keyloom.llm import bpe
from keyloom.llm.alignment import align_tokens, score_links
from keyloom.llm.decontamination import flag_contaminated
from keyloom.llm.inner_products import quantise, top_inner_products
from keyloom.llm.licenses import scan_licenses
from keyloom.llm.line_templates import strip_templates
from keyloom.llm.manifest import build_manifest
from keyloom.llm.packing import SEQUENCE_LENGTH, tokenise_and_chunk, place_pieces
from keyloom.llm.quality import score_quality
from keyloom.llm.repeats import PASSAGE_LENGTH, remove_duplicate_substrings
from keyloom.llm.simhash import group_near_duplicates
from keyloom.llm.tables import read_corpus_table
from keyloom.llm.tokenisers import Tokeniser
from keyloom.llm.toxicity import (
    ToxicityModel,
    sample_labelled_examples,
    score_toxicity,
    train_toxicity_model,
)
from keyloom.llm.url_filters import ALLOW, BLOCK, UrlRule, classify_urls

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses detected in it by name or by notice text."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines, whose template recurs across the corpus, from each document."""
    return strip_templates(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.7
) -> DataFrame:
    """Score each document for quality, holding out a quarter of the documents from training to measure accuracy.

    Documents with a null id can't be labelled. They are still scored, and their ``held_out`` is null.
    """
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    return score_quality(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to the trust and distrust scores propagated to its host."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def repeated_spans(
    spark: SparkSession,
    data_dir: str,
    *,
    min_length: int = 400,
    passage_length: int = PASSAGE_LENGTH,
    above_words: int = 50,
) -> DataFrame:
    """Count each document's bytes in long duplicate substrings, and compute a digest of the remaining text.

    Shorter duplicates of at least ``passage_length`` bytes are not removed. Their bytes are counted too, and a
    document is flagged if they cover more than ``above_words`` consecutive words.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_duplicate_substrings(
        docs, min_length, passage_length=min(passage_length, min_length)
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        f"exists(passage_words, n_words -> n_words > {above_words}) AS has_repeated_passage",
        "aggregate(passages, 0L, (n_bytes, span) -> n_bytes + span.stop - span.start) AS n_passage_bytes",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_embeddings(
    spark: SparkSession, data_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top-k inner products, on embeddings quantised to 1/256, for each id divisible by ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", 256).alias("vector"))
    queries = vectors.filter(col("vec_id") % query_every == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_inner_products(queries, vectors, k, skip_own_id=True)


def token_digests(
    spark: SparkSession, data_dir: str, *, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return its token count and digests of the token ids and decoded text."""
    return bpe.round_trip(
        read_corpus_table(spark, data_dir, "documents"),
        load_corpus_ranks(spark, rank_file),
    ).selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the match positions."""
    return flag_contaminated(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for overall and per-category toxicity, and flag whether it is rejected."""
    return score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        train_corpus_toxicity_model(spark, data_dir),
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's leaf in the corpus Merkle tree, along with its inclusion proof."""
    return build_manifest(read_corpus_table(spark, data_dir, "documents"))


def token_alignments(
    spark: SparkSession,
    data_dir: str,
    *,
    a_file: str | None = None,
    b_file: str | None = None,
) -> DataFrame:
    """Align two tokenisations of each document, and score the alignment links by their corpus frequency."""
    tokeniser_a = Tokeniser.read(
        spark, a_file or get_tokenizer_uri("byte_bpe_50k.json"), specials_are_text=True
    )
    tokeniser_b = Tokeniser.read(
        spark,
        b_file or get_tokenizer_uri("piece_bpe_32k.model"),
        specials_are_text=True,
    )
    aligned = align_tokens(
        read_corpus_table(spark, data_dir, "documents"), tokeniser_a, tokeniser_b
    )
    with_digests = aligned.selectExpr(
        "* EXCEPT (groups)", "if(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256"
    )
    return score_links(with_digests).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    file: str | None = None,
    end_id: int = 1,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack all documents into sequences, and return each chunk's position and a checksum of its token ids."""
    tokeniser = Tokeniser.read(spark, file or get_tokenizer_uri("word_bpe_49k.json"))
    chunks = tokenise_and_chunk(
        read_corpus_table(spark, data_dir, "documents"), tokeniser, end_id, capacity
    )
    with_checksums = chunks.selectExpr(
        "doc_id", "start", "length", "crc32(packed_ids) AS ids_crc32", "doc_tokens"
    )
    return place_pieces(with_checksums, capacity)


def train_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier chain on the corpus's labelled documents."""
    labels = read_corpus_table(spark, data_dir, "labels").select("doc_id", "toxic")
    return train_toxicity_model(
        sample_labelled_examples(
            read_corpus_table(spark, data_dir, "documents"), labels
        )
    )


def load_corpus_ranks(spark: SparkSession, rank_file: str | None = None) -> bpe.Ranks:
    """Load BPE ranks from ``rank_file``, defaulting to :data:`RANK_FILE`."""
    return bpe.read_ranks(spark, rank_file or get_tokenizer_uri(RANK_FILE))


def get_tokenizer_uri(name: str) -> str:
    """Return the URI of a file in the local directory set by the ``TOKENIZER_DIR`` environment variable."""
    if not os.environ.get("TOKENIZER_DIR"):
        raise KeyloomError(
            f"name a tokenizer's file, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return f"file://{Path(os.environ['TOKENIZER_DIR'], name).resolve()}"
