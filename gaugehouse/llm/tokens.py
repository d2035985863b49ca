"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import string
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gaugehouse.llm.corpus import text_or_empty

TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_TEXT_BATCH_SIZE = 768
_WORD_BATCH_SIZE = 256
# The cache keeps the first words seen, which include all the frequent ones.
_WORD_CACHE_SIZE = 450_000

# UTF-8 lead bytes of two-byte Latin and Cyrillic letters, and the two math signs in that range.
_LETTER_LEAD_BYTES = bytes([*range(0xC3, 0xCA), 0xD0, 0xD1])
_NON_LETTER_BYTES = "×÷".encode()


def tokenize(
    documents: DataFrame, tokenizer_path: str, eos_token_id: int, max_length: int
) -> DataFrame:
    """Return ``doc_id``, ``piece`` and ``start`` (zero-based), ``length`` and ``ids`` per piece.

    ``eos_token_id`` is appended to every document, so a null or empty text yields only that token.
    Documents longer than ``max_length`` are split into pieces of that length, with any remainder in
    the first piece. ``ids`` holds little-endian uint32 values. ``tokenizer_path`` points to a
    ``tokenizers`` definition file, which is read on the driver and broadcast to the executors.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = _CachingEncoder(
                broadcast_state.value["definition"]
            )
        encoder = broadcast_state.value["encoder"]
        eos_bytes = np.array([eos_token_id], TOKEN_ID_DTYPE).tobytes()
        for batch in batches:
            for offset in range(0, len(batch), _TEXT_BATCH_SIZE):
                doc_ids, texts = batch.slice(offset, _TEXT_BATCH_SIZE).columns
                rows = [
                    {"doc_id": doc_id, **piece}
                    for doc_id, ids in zip(
                        doc_ids.to_pylist(), encoder.encode(texts), strict=True
                    )
                    for piece in _split_into_pieces(
                        ids.tobytes() + eos_bytes, max_length
                    )
                ]
                yield pa.RecordBatch.from_pylist(rows, _PIECE_SCHEMA)
                pa.default_memory_pool().release_unused()

    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per word when doing so cannot change the output.

    A plain byte-level tokenizer always splits at certain boundaries regardless of context, so the
    words between them can be encoded independently. Other tokenizers encode whole texts uncached.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = (
            _token_bytes(config) if _is_plain_byte_level(config) else None
        )
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        if self._token_bytes is None:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings]
        self._words, self._ids = (
            self._words[:_WORD_CACHE_SIZE],
            self._ids[:_WORD_CACHE_SIZE],
        )
        words, first_word_indices = _split_words(texts)
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_ids = self._ids_of(dict_encoded.dictionary[n_cached:])
        self._words, self._ids = dict_encoded.dictionary, pa.concat_arrays(
            [self._ids, new_ids]
        )
        ids = self._ids.take(dict_encoded.indices[n_cached:])
        return np.split(
            ids.values.to_numpy(), ids.offsets.to_numpy()[first_word_indices[1:]]
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        batches = (
            words[i : i + _WORD_BATCH_SIZE]
            for i in range(0, len(words), _WORD_BATCH_SIZE)
        )
        options = {"is_pretokenized": True, "add_special_tokens": False}
        encoded = (
            self._tokenizer.encode_batch_fast([batch.to_pylist()], **options)
            for batch in batches
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for (encoding,) in encoded), TOKEN_ID_DTYPE
        )
        word_offsets = _get_byte_offsets(words) - _get_byte_offsets(words)[0]
        token_offsets = np.searchsorted(
            self._token_bytes[ids].cumsum(), word_offsets, "right"
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words in all texts, and the index of each text's first word.

    Splits between a letter and a period or comma, and between any of these and a space or newline.
    """
    texts = texts.cast(pa.large_string())
    offsets = _get_byte_offsets(texts)
    data_buffer = texts.buffers()[2]
    raw = data_buffer[offsets[0] : offsets[-1]].to_pybytes()
    starts = offsets - offsets[0]

    def match_bytes(values: bytes) -> np.ndarray:
        return np.frombuffer(
            raw.translate(bytes(byte in values for byte in range(256))), bool
        )

    is_punct = match_bytes(b".,")
    is_space = match_bytes(b" \n")
    ends_letter = match_bytes(string.ascii_letters.encode()).copy()
    ends_letter[1:] |= (
        match_bytes(_LETTER_LEAD_BYTES)[:-1] & ~match_bytes(_NON_LETTER_BYTES)[1:]
    )
    is_boundary = np.zeros(len(raw) + 1, bool)
    is_boundary[1:-1] = (
        ends_letter[:-1] & is_punct[1:] | (ends_letter | is_punct)[:-1] & is_space[1:]
    )
    is_boundary[starts] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(raw)
    )
    return words, np.searchsorted(boundaries, starts[:-1])


def _get_byte_offsets(texts: pa.LargeStringArray) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    crosses_word_boundary = (
        token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" \n.,")
        for token in config["added_tokens"]
    )
    return (
        config["normalizer"] is None
        and (config["model"].get("type"), pre_tokenizer.get("type"))
        == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(crosses_word_boundary)
    )


def _token_bytes(config: dict) -> np.ndarray:
    """Return the byte length of each token, indexed by token id."""
    sizes = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    sizes |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


def _split_into_pieces(ids: bytes, max_length: int) -> Iterator[dict]:
    bytes_per_id = TOKEN_ID_DTYPE.itemsize
    ends = reversed(range(len(ids) // bytes_per_id, 0, -max_length))
    for piece_index, (start, end) in enumerate(pairwise([0, *ends])):
        piece_ids = ids[start * bytes_per_id : end * bytes_per_id]
        yield {
            "piece": piece_index,
            "start": start,
            "length": end - start,
            "ids": piece_ids,
        }
