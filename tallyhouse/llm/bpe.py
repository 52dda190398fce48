"""Byte-level byte-pair encoding (BPE) and decoding, with merges vectorized across pre-tokens."""

import base64
import hashlib
from collections.abc import Iterable, Mapping
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    split_rows_by_size,
)
from tallyhouse.llm.blocks import (
    build_binary_array,
    block_spans,
    flatten_binary_array,
    build_list_array,
    flatten_list_array,
)
from tallyhouse.llm.documents import sanitize_text
from tallyhouse.llm.pretokens import pre_tokenize
from tallyhouse.session import configure_session

# Merge cost is quadratic in the matrix width, so pre-tokens are split into strips of at most this many bytes.
STRIP_BYTES = 512
_NO_MERGE = np.iinfo(np.int32).max
_IDS_PER_BLOCK = 1 << 20


class MergeTable:
    """An open-addressing hash table that maps a pair of token ids to the merged token's id, which is also its rank."""

    def __init__(self, merges: Mapping[tuple[int, int], int]):
        self.bits = (8 * len(merges) + 1).bit_length()
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, _NO_MERGE, np.int32)
        keys = self._keys(*np.array(list(merges), np.int32).reshape(-1, 2).T)
        ranks = np.array(list(merges.values()), np.int32)
        slots = self._slots(keys)
        while len(keys):
            is_empty = self.keys[slots] < 0
            self.keys[slots[is_empty]] = keys[is_empty]
            inserted = self.keys[slots] == keys
            self.ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = (slots[~inserted] + 1) % len(self.keys)

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) << 32 | right).ravel()

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - self.bits).view(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._keys(left, right)
        slots = self._slots(keys)
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self.keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
            slots[pending] = (slots[pending] + 1) % len(self.keys)
        return self.ranks[slots].reshape(left.shape)


class Vocabulary:
    """A BPE vocabulary of ranked byte strings. A token's rank is its id, and lower ranks merge first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.padding = max(tokens_by_rank) + 1
        self.spellings = pa.array(
            [tokens_by_rank.get(rank, b"") for rank in range(self.padding)], pa.binary()
        )
        self.ranks = dict(ranks)
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        self.pairs = MergeTable(
            {
                (ranks[a], ranks[b]): rank
                for a, b, rank in splits
                if a in ranks and b in ranks
            }
        )

    @classmethod
    def from_rank_file(cls, path: Path | str) -> "Vocabulary":
        """Load a vocabulary from a file with one base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def _merge_rows(self, tokens: np.ndarray) -> np.ndarray:
        """Repeatedly merge the leftmost lowest-ranked pair in each padded row until no mergeable pairs remain."""
        merged = np.full_like(tokens, self.padding)
        rows = np.arange(len(tokens))
        tokens = np.pad(tokens, ((0, 0), (1, 1)), constant_values=self.padding)
        ranks = self.pairs.rank(tokens[:, :-1], tokens[:, 1:])
        while len(rows):
            merge_pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(rows)), merge_pos]
            can_merge = min_rank != _NO_MERGE
            merged[rows[~can_merge], : tokens.shape[1] - 2] = tokens[~can_merge, 1:-1]

            # Compact the matrix: drop finished rows and remove the merged position from the remaining ones.
            keep_mask = can_merge[:, None] & (
                np.arange(tokens.shape[1]) != merge_pos[:, None]
            )
            rows = rows[can_merge]
            merge_pos = merge_pos[can_merge]
            min_rank = min_rank[can_merge]
            tokens = tokens[keep_mask].reshape(len(rows), tokens.shape[1] - 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(rows), ranks.shape[1] - 1)
            row_idx = np.arange(len(rows))
            tokens[row_idx, merge_pos] = min_rank
            ranks[row_idx, merge_pos - 1] = self.pairs.rank(
                tokens[row_idx, merge_pos - 1], min_rank
            )
            ranks[row_idx, merge_pos] = self.pairs.rank(
                min_rank, tokens[row_idx, merge_pos + 1]
            )
        return merged

    def _merge(self, strips: pa.Array) -> pa.Array:
        """Return the token ids of each byte string, using one padded matrix per length bucket."""
        data, offsets = flatten_binary_array(strips)
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = np.full(len(data), self.padding, np.int32)
        step = np.maximum(4, 2 ** np.frexp(lengths)[1] // 4)
        widths = -(-lengths // step) * step
        for width in np.unique(widths):
            bucket = np.flatnonzero(widths == width)
            positions = concat_ranges(starts[bucket], lengths[bucket])
            mask = np.arange(width) < lengths[bucket, None]
            tokens = np.full(mask.shape, self.padding, np.int32)
            tokens[mask] = self.byte_ids[data[positions]]
            ids[positions] = self._merge_rows(tokens)[mask]
        token_positions = np.flatnonzero(ids != self.padding)
        return build_list_array(
            ids[token_positions], np.searchsorted(token_positions, offsets)
        )

    def _stitched(self, strips: Iterable[list[int]]) -> list[int]:
        """Combine separately encoded strips into the token ids of the full pre-token.

        A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is. Tokens around each
        strip boundary are therefore re-encoded in a window that grows until its outermost tokens are unchanged.
        """

        @lru_cache
        def reencode(*ids: int) -> list[int]:
            return self._merge(self.decode(pa.array([ids])))[0].as_py()

        merged_ids: list[int] = []
        for next_ids in strips:
            radius = 1
            while merged_ids:
                boundary_ids = reencode(*merged_ids[-radius:], *next_ids[:radius])
                is_left_stable = (
                    radius >= len(merged_ids) or boundary_ids[0] == merged_ids[-radius]
                )
                if is_left_stable and (
                    radius >= len(next_ids) or boundary_ids[-1] == next_ids[radius - 1]
                ):
                    merged_ids[-radius:], next_ids = boundary_ids, next_ids[radius:]
                    break
                radius *= 2
            merged_ids += next_ids
        return merged_ids

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode each pre-token by direct vocabulary lookup, falling back to merging its bytes."""
        vocab_ids = pc.index_in(pieces, self.spellings)
        data, offsets = flatten_binary_array(pieces.filter(vocab_ids.is_null()))
        strip_counts = -(-np.diff(offsets) // STRIP_BYTES)
        strip_starts = np.repeat(
            offsets[:-1], strip_counts
        ) + STRIP_BYTES * concat_ranges(0, strip_counts)
        strips = self._merge(
            build_binary_array(data, np.append(strip_starts, len(data)))
        )

        rows = lengths_to_offsets(strip_counts)[:-1]
        long_pieces = np.flatnonzero(strip_counts > 1)
        combined = [
            self._stitched(strips.slice(rows[i], strip_counts[i]).to_pylist())
            for i in long_pieces
        ]
        rows[long_pieces] = len(strips) + np.arange(len(long_pieces))
        take_indices = np.arange(len(pieces))
        take_indices[np.flatnonzero(vocab_ids.is_null())] = len(pieces) + rows
        single_tokens = build_list_array(
            vocab_ids.fill_null(self.padding).to_numpy()[:, None]
        )
        return pa.concat_arrays(
            [single_tokens, strips, pa.array(combined, strips.type)]
        ).take(take_indices)

    def _encode_block(self, texts: pa.Array) -> pa.Array:
        pieces, text_offsets = pre_tokenize(texts)
        dict_array = pieces.dictionary_encode()
        ids, piece_offsets = flatten_list_array(
            self._encode_pieces(dict_array.dictionary).take(dict_array.indices)
        )
        return build_list_array(ids, piece_offsets[text_offsets])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. Each distinct pre-token is encoded only once per block."""
        blocks = [
            self._encode_block(texts[start:stop]) for start, stop in block_spans(texts)
        ]
        return pa.chunked_array(blocks, pa.list_(pa.int32())).combine_chunks()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes. An out-of-vocabulary id raises an error."""
        ids, offsets = flatten_list_array(id_lists)
        blocks = []
        for start, stop in split_rows_by_size(offsets, _IDS_PER_BLOCK):
            data, token_offsets = flatten_binary_array(
                self.spellings.take(ids[offsets[start] : offsets[stop]])
            )
            blocks.append(
                build_binary_array(
                    data, token_offsets[offsets[start : stop + 1] - offsets[start]]
                )
            )
        return pa.chunked_array(blocks, pa.binary()).combine_chunks()


def _token_ids(documents: DataFrame, vocabulary: Vocabulary) -> Column:
    configure_session(documents.sparkSession)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return vocabulary.encode(texts)

    return encode(sanitize_text())


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row, matching ``tiktoken`` without special tokens.

    Pre-tokens are bucketed by length into padded matrices. Rank ties are broken by merging the leftmost pair first.
    No shuffle is needed. Null and empty texts produce no tokens, and long texts are not truncated. Rows with a null or
    duplicate ``doc_id`` are encoded normally, other columns are ignored, and empty input returns no rows.
    """
    return documents.select(
        "doc_id", _token_ids(documents, vocabulary).alias("token_ids")
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and the binary ``content`` decoded from ``token_ids``. Null lists are treated as empty."""
    configure_session(encoded.sparkSession)

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    return encoded.select(
        "doc_id", decode(F.array_compact("token_ids")).alias("content")
    )


def _sha256_digests(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(values[start:stop]).hexdigest()
            for start, stop in pairwise(offsets)
        ],
        pa.string(),
    )


def round_trip(
    documents: DataFrame, vocabulary: Vocabulary, keep_ids: bool = True
) -> DataFrame:
    """Encode each row as in ``encode_documents``, decode it again, and compute checksums of both results.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (over the ids as little-endian 32-bit integers),
    ``decoded_sha256`` and, if ``keep_ids`` is set, ``token_ids``. Both steps run in the same Python worker.
    """
    schema = (
        "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
        + ", token_ids array<int>" * keep_ids
    )

    @F.arrow_udf(schema)
    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_list_array(id_lists)
        columns = {
            "n_tokens": pa.array(np.diff(offsets)),
            "ids_sha256": _sha256_digests(ids.astype("<u4"), offsets),
            "decoded_sha256": _sha256_digests(
                *flatten_binary_array(vocabulary.decode(id_lists))
            ),
        } | ({"token_ids": id_lists} if keep_ids else {})
        return pa.StructArray.from_arrays(list(columns.values()), names=list(columns))

    results = documents.select(
        "doc_id", compute_checksums(_token_ids(documents, vocabulary)).alias("result")
    )
    return results.select("doc_id", "result.*")
