"""Vectorized tokenization of text blocks, without allocating a Python object per word."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64_view,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    salted_hash,
)
from tallyhouse.llm.blocks import build_binary_array, flatten_binary_array

SPACE, OTHER, LETTER, NUMBER = range(4)
# The characters with Unicode's White_Space property.
_WHITE_SPACE_PATTERN = r"[\t-\r\x85\pZ]"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _classify_code_points(code_points: Sequence[int]) -> np.ndarray:
    characters = pa.array(map(chr, code_points), pa.string())
    is_space = pc.match_substring_regex(characters, _WHITE_SPACE_PATTERN)
    masks = [
        np.asarray(mask)
        for mask in (
            is_space,
            pc.utf8_is_alpha(characters),
            pc.utf8_is_numeric(characters),
        )
    ]
    return np.select(masks, [SPACE, LETTER, NUMBER], OTHER).astype(np.uint8)


_ASCII_CLASSES = _classify_code_points(range(128)).tobytes().ljust(256, b"\0")


def _decode_utf8(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offset of each text."""
    return _decode_utf8(flatten_binary_array(texts)[0]), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each byte of UTF-8 text with the class of the character it belongs to."""
    classes = np.frombuffer(bytearray(data).translate(_ASCII_CLASSES), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = _decode_utf8(data[non_ascii])
    distinct_code_points = np.flatnonzero(lookup := np.bincount(code_points))
    lookup[distinct_code_points] = _classify_code_points(distinct_code_points)
    classes[non_ascii] = np.repeat(
        lookup[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return classes


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each run of true values. Runs never cross row boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask > continues_run[:-1]),
        np.flatnonzero(mask > continues_run[1:]) + 1,
    )


def extract_words(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the runs of bytes selected by ``word_mask`` and the offset of each text's first word."""
    starts, stops = find_runs(word_mask, offsets)
    return build_binary_array(
        data[word_mask], lengths_to_offsets(stops - starts)
    ), np.searchsorted(starts, offsets)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    chunk_view = sliding_uint64_view(data, "<")
    hashes = salted_hash(
        chunk_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)], lengths
    )
    long_spans = np.flatnonzero(lengths > 8)
    chunk_offsets = lengths_to_offsets(extra_chunks := (lengths[long_spans] - 1) // 8)
    span_ids = long_spans[offsets_to_row_indices(chunk_offsets)]
    byte_offsets = 8 * concat_ranges(1, extra_chunks)
    chunks = (
        chunk_view[starts[span_ids] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
    )
    hashes[long_spans] += row_sums(salted_hash(chunks, -byte_offsets), chunk_offsets)
    return hashes


def _find_ideograph_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the start and stop byte offsets of kana and Chinese characters (U+3000-U+9FFF and U+20000-U+3FFFF)."""
    lead_offsets = np.flatnonzero(data >= 0xE3)
    bmp = lead_offsets[data[lead_offsets] <= 0xE9]
    supplementary = lead_offsets[
        (data[lead_offsets] == 0xF0) & (data[lead_offsets + 1] >= 0xA0)
    ]
    return np.concatenate((bmp, bmp + 3, supplementary, supplementary + 4))


def hash_words(
    texts: pa.Array, keep_punctuation: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each lower-cased word and the offset of each text's first word.

    With ``keep_punctuation``, words are split on whitespace only. Otherwise they are runs of letters and digits, or
    single characters in Chinese and Japanese, which are written without spaces.
    """
    data, offsets = flatten_binary_array(pc.utf8_lower(texts))
    boundaries = (
        offsets
        if keep_punctuation
        else np.append(offsets, _find_ideograph_boundaries(data))
    )
    starts, stops = find_runs(
        classify_bytes(data) >= (OTHER if keep_punctuation else LETTER), boundaries
    )
    return _hash_spans(data, starts, stops - starts), np.searchsorted(starts, offsets)


def hash_windows(word_hashes: np.ndarray, positions: Sequence[int]) -> np.ndarray:
    """Hash the words at the given ascending ``positions`` within each full sliding window over ``word_hashes``."""
    num_windows = max(len(word_hashes) - positions[-1], 0)
    hashes = np.zeros(num_windows, np.uint64)
    for position in positions:
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[position : position + num_windows]
    return mix64(hashes)
