"""Byte-level BPE encoding and decoding of a corpus, using a rank file in tiktoken format.

No shuffle is needed. Each task merges each distinct piece of text once, with :mod:`keyloom.llm.pair_merging`, and
stores its token ids in a bounded cache.
"""

import base64
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from keyloom.llm.batches import split_batches_by_bytes, release_memory, utf8_bytes
from keyloom.llm.pair_merging import PairRanks, merge_pairs
from keyloom.sources.folder import Folder

Ranks = dict[bytes, int]

# The pre-tokenisation regex of GPT-2 and its successors. It splits text into pieces that are merged independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. Existing tokenisers still treat them as symbols.
_ADDED_AFTER_UNICODE_16 = re.compile(
    "[՘֋-֌࢏౜೜₏₝-₟꟎-꟏꟒꟔꟝꟢꟱꭬-꭭"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)
_BEYOND_CYRILLIC_PATTERN = re.compile("[^\x00-ԯ]")

_TEXT_BATCH_BYTES = 1 << 20
_PIECE_BATCH_BYTES = 1 << 16
_CACHE_BYTES = 1 << 26
_BYTES_PER_CACHE_ENTRY = 130


def read_ranks(spark: SparkSession, path: str) -> Ranks:
    """Read a rank file from any file system Spark supports. Each line holds a Base64-encoded token and its rank."""
    lines = Folder(spark, path).read_text("").splitlines()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, filter(None, lines))
    }


def encode(docs: DataFrame, ranks: Ranks, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode documents as ``doc_id`` and ``token_ids``. There are no special tokens, and ties merge leftmost first.

    There is one output row per input row, including duplicates and rows with a null ``doc_id``, so empty input gives
    empty output. Other columns are ignored. A null or empty text has no tokens, and malformed UTF-8 is replaced with
    U+FFFD. Texts and words are not truncated.
    """

    def build_columns(packed_ids: list[bytes]) -> dict[str, pa.Array]:
        return {
            "token_ids": pa.array(
                [np.frombuffer(ids, "<i4") for ids in packed_ids], pa.list_(pa.int32())
            )
        }

    return _encode_documents(
        docs, ranks, pattern, build_columns, "token_ids array<int>"
    )


def decode(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode ``token_ids``, returning ``doc_id`` and ``decoded`` bytes. Null decodes as empty; unknown ids raise."""
    decoder = _make_decoder(encoded.sparkSession, ranks)

    def decode_batch(token_ids: pa.Array) -> pa.Array:
        return decoder(ids.as_py() or () for ids in token_ids)

    return encoded.select(
        "doc_id", arrow_udf(decode_batch, "binary")("token_ids").alias("decoded")
    )


def round_trip(
    docs: DataFrame, ranks: Ranks, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass, returning ``doc_id``, ``packed_ids`` and ``decoded`` bytes.

    The ids are packed as little-endian unsigned 32-bit integers, the format used by training shards.
    """
    decoder = _make_decoder(docs.sparkSession, ranks)

    def build_columns(packed_ids: list[bytes]) -> dict[str, pa.Array]:
        decoded = decoder(np.frombuffer(ids, "<u4").tolist() for ids in packed_ids)
        return {"packed_ids": pa.array(packed_ids, pa.binary()), "decoded": decoded}

    return _encode_documents(
        docs, ranks, pattern, build_columns, "packed_ids binary, decoded binary"
    )


def _encode_documents(
    docs: DataFrame,
    ranks: Ranks,
    pattern: str,
    build_columns: Callable[[list[bytes]], dict[str, pa.Array]],
    columns_ddl: str,
) -> DataFrame:
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(broadcast_ranks.value, pattern)
        for batch in split_batches_by_bytes(batches, "bytes", _TEXT_BATCH_BYTES):
            packed_ids = encoder.encode(
                [text.decode(errors="replace") for text in batch["bytes"].to_pylist()]
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **build_columns(packed_ids)}
            )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from encode_batches(batches)
        release_memory()

    texts = docs.select(col("doc_id").cast("bigint"), utf8_bytes("text").alias("bytes"))
    return texts.mapInArrow(encode_partition, f"doc_id bigint, {columns_ddl}")


def _make_decoder(
    spark: SparkSession, ranks: Ranks
) -> Callable[[Iterable[list[int]]], pa.Array]:
    tokens_by_id = spark.sparkContext.broadcast(
        {rank: token for token, rank in ranks.items()}
    )

    def decode_sequences(sequences: Iterable[list[int]]) -> pa.Array:
        return pa.array(
            [b"".join(map(tokens_by_id.value.__getitem__, ids)) for ids in sequences],
            pa.binary(),
        )

    return decode_sequences


class _Encoder:
    def __init__(self, ranks: Ranks, pattern: str):
        self._pattern = regex.compile(pattern)
        self._pair_ranks = PairRanks(ranks)

        # A piece that exactly matches a vocabulary token maps to that token, even if merging would not produce it.
        self._whole = {
            token.decode(errors="surrogateescape"): rank.to_bytes(4, "little")
            for token, rank in ranks.items()
        }
        self._known = dict(self._whole)
        self._cached_bytes = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """Return the packed token ids of each text."""
        if self._cached_bytes > _CACHE_BYTES:
            self._known, self._cached_bytes = dict(self._whole), 0
        pieces_per_text = [self._split(text) for text in texts]
        self._learn(set(chain.from_iterable(pieces_per_text)).difference(self._known))
        return [
            b"".join(map(self._known.__getitem__, pieces)) for pieces in pieces_per_text
        ]

    def _split(self, text: str) -> list[str]:
        if not (
            _BEYOND_CYRILLIC_PATTERN.search(text)
            and _ADDED_AFTER_UNICODE_16.search(text)
        ):
            return self._pattern.findall(text)
        sizes = map(len, self._pattern.findall(_ADDED_AFTER_UNICODE_16.sub("�", text)))
        return [
            text[start:stop] for start, stop in pairwise(accumulate(sizes, initial=0))
        ]

    def _learn(self, pieces: set[str]) -> None:
        sorted_pieces = sorted(map(str.encode, pieces), key=len)
        for log2_size, bucket in groupby(
            sorted_pieces, lambda piece: (len(piece) - 1).bit_length()
        ):
            bucket = list(bucket)
            batch_size = max(_PIECE_BATCH_BYTES >> log2_size, 1)
            for start in range(0, len(bucket), batch_size):
                batch = bucket[start : start + batch_size]
                packed_ids = merge_pairs(batch, self._pair_ranks)
                self._known.update(zip(map(bytes.decode, batch), packed_ids))
                self._cached_bytes += sum(
                    map(len, batch + packed_ids)
                ) + _BYTES_PER_CACHE_ENTRY * len(batch)
