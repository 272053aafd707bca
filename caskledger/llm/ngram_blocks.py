"""Encode documents as blocks of word ids, and their n-grams as packed runs of sorted hashes.

One row per n-gram would be several times the size of the text. Instead, each row of an n-gram table
holds the distinct n-grams of one block in one hash range, at about nine bytes per n-gram.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from caskledger.llm.rows import to_valid_unicode
from caskledger.storage.scratch import materialize

_BLOCK_SCHEMA = "doc_ids array<long>, lengths array<long>, vocabulary binary, words binary, tokens long"
# The odd integer nearest to 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True, eq=False)
class Block:
    """The concatenated word hashes of whole documents, with each document's word count."""

    words: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch, row_index: int) -> "Block":
        byte_planes = np.frombuffer(
            zstandard.decompress(batch["words"][row_index].as_py()), np.uint8
        )
        word_ids = byte_planes.reshape(4, -1).T.copy().view("<u4").ravel()
        vocabulary = np.frombuffer(batch["vocabulary"][row_index].as_py(), np.uint64)
        return cls(vocabulary[word_ids], batch["lengths"][row_index].values.to_numpy())

    @property
    def documents(self) -> np.ndarray:
        """The index of each word's document within the block."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield n-gram end positions and 64-bit hashes for each n from 1 to ``order``."""
        doc_starts = np.cumsum(self.lengths) - self.lengths
        positions_in_doc = np.arange(len(self.words)) - np.repeat(
            doc_starts, self.lengths
        )
        hashes = self.words
        for context_length in range(order):
            if context_length:
                prefix_hashes = np.roll(hashes, 1)
                hashes = (
                    prefix_hashes ^ prefix_hashes >> 29
                ) * _HASH_MULTIPLIER + self.words
            end_positions = np.flatnonzero(positions_in_doc >= context_length)
            yield end_positions, hashes[end_positions]


def encode(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Materialise documents as numbered blocks, lowercased and tokenised on ASCII whitespace."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.binary_length(batch["text"]).to_numpy()
            block_indices = (np.cumsum(lengths) - lengths) // block_bytes
            _, start_rows, row_counts = np.unique(
                block_indices, return_index=True, return_counts=True
            )
            yield from (
                _encode_block(batch.slice(*row_slice))
                for row_slice in zip(start_rows, row_counts)
            )

    texts = docs.select(F.col("doc_id").cast("long"), to_valid_unicode().alias("text"))
    block_id = F.monotonically_increasing_id()
    return materialize(
        texts.mapInArrow(encode_batches, _BLOCK_SCHEMA).withColumn("block", block_id)
    )


def pack_counts(counts: np.ndarray, boundaries: np.ndarray) -> pa.Array:
    """Encode counts as 7-bit varints, with one binary value per pair of consecutive boundaries."""
    widths = 1 + np.searchsorted(128 ** np.arange(1, 9), counts, "right")
    offsets = np.append(0, np.cumsum(widths))
    packed = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    remaining = counts
    while len(remaining):
        has_more = remaining > 127
        packed[positions] = remaining & 127 | has_more << 7
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> 7
    return _to_binary_array(packed, offsets[boundaries])


def unpack_counts(runs: pa.ChunkedArray) -> np.ndarray:
    packed = _concat_to_numpy(runs, np.uint8)
    offsets = np.append(0, np.flatnonzero(packed < 128) + 1)[:-1]
    counts = (packed[offsets] & 127).astype(np.int64)
    pending = np.flatnonzero(packed[offsets] > 127)
    byte_index = 1
    while len(pending):
        next_bytes = packed[offsets[pending] + byte_index].astype(np.int64)
        counts[pending] |= (next_bytes & 127) << 7 * byte_index
        pending = pending[next_bytes > 127]
        byte_index = byte_index + 1
    return counts


def pack_hashes(hashes: np.ndarray, boundaries: np.ndarray) -> pa.Array:
    return _to_binary_array(hashes, boundaries * hashes.itemsize)


def unpack_hashes(runs: pa.ChunkedArray) -> np.ndarray:
    return _concat_to_numpy(runs, np.uint64)


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _concat_to_numpy(runs: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(runs.to_numpy()), dtype)


def _encode_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    tokens = pc.ascii_split_whitespace(pc.utf8_lower(docs["text"]))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    doc_indices = tokens.value_parent_indices().filter(is_word).to_numpy()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    # Split the word ids into byte planes so that the high bytes compress to almost nothing.
    byte_planes = words.indices.to_numpy().astype("<u4").view(np.uint8).reshape(-1, 4).T
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
            "lengths": [np.bincount(doc_indices, minlength=len(docs))],
            "vocabulary": [
                np.fromiter(map(xxh64_intdigest, vocabulary), np.uint64).tobytes()
            ],
            "words": [zstandard.compress(byte_planes.tobytes(), 1)],
            "tokens": [len(words)],
        }
    )
