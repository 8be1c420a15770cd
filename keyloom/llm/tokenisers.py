"""Corpus tokenisation with pretrained tokenizers and a word-level cache.

Common subword tokenizers never merge a non-whitespace character with a following space or newline, or a letter with
a following comma or full stop, so splitting a text at those boundaries does not change its token ids. Each batch is
split into words this way and dictionary-encoded with Arrow, and only uncached words are sent to the tokenizer library.
"""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from keyloom.llm.batches import (
    to_binary_array,
    flatten_with_offsets,
    split_batches_by_bytes,
)
from keyloom.sources.folder import Folder

Batches = Iterable[pa.RecordBatch]

_TEXT_BYTES_PER_BATCH = 1 << 23
_CACHE_BYTES = 1 << 26
_WORDS_PER_CALL = 1 << 12

# Unicode whitespace, plus SentencePiece's space marker (U+2581).
_WHITESPACE_CHARS = [
    character for character in map(chr, range(0x3001)) if character.isspace()
] + ["▁"]

# Must still be alphabetic when lowercased. Dotted capital I gains a combining mark, which is grouped with punctuation.
_LATIN_LETTERS = [
    character for character in map(chr, range(0x250)) if character.lower().isalpha()
]

# Word splitting is disabled if a tokenizer gives different ids for this text word by word than as a whole.
_PROBE_TEXT = " Of the   two,\r\nit's  in the\t \n\n 12 \u0301e. ▁ In (a), e.g. U.S. \n"

# Serialised protobuf ``normalizer_spec { add_dummy_prefix: false }``. Appending it to a model overrides that setting.
_NO_DUMMY_PREFIX_PROTO = b"\x1a\x02\x18\x00"


class Tokeniser(NamedTuple):
    """A serialised tokenizer: either JSON for the tokenizers library or a SentencePiece model.

    SentencePiece's dummy prefix (leading space) is disabled. With ``specials_are_text``, special token strings in the
    input are encoded as ordinary text, which SentencePiece always does.
    """

    definition: bytes
    specials_are_text: bool = False

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, *, specials_are_text: bool = False
    ) -> "Tokeniser":
        """Read a tokenizer file from any file system that Spark supports."""
        return cls(Folder(spark, path).read_bytes(), specials_are_text)

    def open(self) -> "_JsonModel | _PieceModel":
        """Load the model, which provides ``encode`` for a list of texts and ``spellings`` for each token id's bytes."""
        is_json = self.definition.lstrip(b" \r\t").startswith(b"{")
        return _JsonModel(*self) if is_json else _SentencePieceModel(self.definition)


def make_batch_tokeniser(
    spark: SparkSession, **tokenisers: Tokeniser
) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """Build an executor-side function that tokenises each batch's ``bytes`` column, adding one id column per keyword.

    No special tokens are added, and malformed UTF-8 is decoded as U+FFFD. The tokenizer files are broadcast. Python
    workers retain broadcast values between tasks, so the word cache is stored there too for reuse across tasks.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"files": [tuple(tokeniser) for tokeniser in tokenisers.values()]}
    )
    id_columns = list(tokenisers)

    def add_token_ids(batches: Batches) -> Iterator[pa.RecordBatch]:
        state = broadcast_state.value
        if "cache" not in state:
            state["cache"] = CachingEncoder(
                [Tokeniser(*fields) for fields in state["files"]]
            )
        for batch in split_batches_by_bytes(batches, "bytes", _TEXT_BYTES_PER_BATCH):
            yield pa.record_batch(
                [*batch.columns, *state["cache"].encode(batch["bytes"])],
                batch.schema.names + id_columns,
            )

    return add_token_ids


class CachingEncoder:
    """Encodes texts with multiple tokenizers, caching words and their token ids up to roughly ``max_bytes``."""

    def __init__(self, tokenisers: Sequence[Tokeniser], max_bytes: int = _CACHE_BYTES):
        self._models = [tokeniser.open() for tokeniser in tokenisers]
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_binary())
        self._ids = [pa.array([], pa.large_list(pa.int32()))] * len(tokenisers)

        self._ends_a_blank = _build_char_end_table(_WHITESPACE_CHARS)
        self._ends_a_letter = _build_char_end_table(_LATIN_LETTERS)
        self.cuts_texts = True
        probe_ids = [
            ids.to_pylist() for ids in self.encode(pa.array([_PROBE_TEXT.encode()]))
        ]
        self.cuts_texts = probe_ids == [
            model.encode([_PROBE_TEXT]) for model in self._models
        ]

    def encode(self, texts: pa.Array) -> list[pa.LargeListArray]:
        """Encode binary ``texts``, returning one array of token id lists per tokenizer."""
        data, text_offsets = flatten_with_offsets(texts)
        word_offsets = self._word_bounds(data, text_offsets)
        cache_indices = self._look_up(to_binary_array(data, word_offsets))
        first_word_indices = np.searchsorted(word_offsets, text_offsets)
        ids_by_word = (ids.take(cache_indices) for ids in self._ids)
        return [
            pa.LargeListArray.from_arrays(
                ids.offsets.take(first_word_indices), ids.values
            )
            for ids in ids_by_word
        ]

    def _word_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self.cuts_texts:
            space_offsets = (
                np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
            )
            is_boundary[
                space_offsets[
                    ~self._ends_a_blank[
                        data[space_offsets - 2], data[space_offsets - 1]
                    ]
                ]
            ] = True
            punct_offsets = (
                np.flatnonzero((data[2:] == ord(",")) | (data[2:] == ord("."))) + 2
            )
            is_boundary[
                punct_offsets[
                    self._ends_a_letter[
                        data[punct_offsets - 2], data[punct_offsets - 1]
                    ]
                ]
            ] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's cache index, encoding misses. A full cache retains its older, more frequent half."""
        cache_bytes = self._words.nbytes + sum(ids.nbytes for ids in self._ids)
        n_retained = (
            len(self._words) // 2 if cache_bytes > self._max_bytes else len(self._words)
        )
        encoded = pa.concat_arrays(
            [self._words[:n_retained], words]
        ).dictionary_encode()
        chunks_by_model = [[ids[:n_retained]] for ids in self._ids]
        for start in range(n_retained, len(encoded.dictionary), _WORDS_PER_CALL):
            new_words = [
                word.decode(errors="replace")
                for word in encoded.dictionary.slice(start, _WORDS_PER_CALL).to_pylist()
            ]
            for chunks, model in zip(chunks_by_model, self._models):
                chunks.append(pa.array(model.encode(new_words), chunks[0].type))
        self._words, self._ids = encoded.dictionary, [
            pa.concat_arrays(chunks) for chunks in chunks_by_model
        ]
        return encoded.indices[n_retained:]


def _build_char_end_table(characters: Iterable[str]) -> np.ndarray:
    """Build a lookup table of the UTF-8 byte pairs whose second byte may be the end of one of ``characters``."""
    is_char_end = np.zeros((256, 256), bool)
    for *prefix, last_byte in map(str.encode, characters):
        is_char_end[prefix[-1] if prefix else slice(None), last_byte] = True
    return is_char_end


class _JsonModel:
    def __init__(self, definition: bytes, specials_are_text: bool):
        # Spark allocates one core per task, so the library's own threads would only cause contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = tokenizers.Tokenizer.from_buffer(definition)
        self._model.encode_special_tokens = specials_are_text
        self._model.no_truncation()
        self._model.no_padding()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._model.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def spellings(self) -> list[bytes]:
        """Return each token's bytes. Byte-level BPE keeps printable bytes and maps the rest to code points 256 and up."""
        alphabet = set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
        extra_code_points = count(256)
        byte_decoder = {
            byte if chr(byte) in alphabet else next(extra_code_points): byte
            for byte in range(256)
        }
        tokens = (
            self._model.id_to_token(token_id) or ""
            for token_id in range(max(self._model.get_vocab().values()) + 1)
        )
        return [
            token.translate(byte_decoder).encode("latin-1", errors="replace")
            for token in tokens
        ]


class _SentencePieceModel:
    def __init__(self, definition: bytes):
        self._model = sentencepiece.SentencePieceProcessor(
            model_proto=definition + _NO_DUMMY_PREFIX_PROTO
        )

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)

    def spellings(self) -> list[bytes]:
        pieces = enumerate(map(self._model.id_to_piece, range(len(self._model))))
        return [
            (
                bytes.fromhex(piece[3:5])
                if self._model.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in pieces
        ]
