"""Pre-tokenization for byte-level tokenizers: split texts into pre-tokens that are encoded independently."""

import os
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from tallyhouse.llm.blocks import build_binary_array, flatten_binary_array
from tallyhouse.llm.words import SPACE, classify_bytes

# The published split pattern for byte-level vocabularies, and the contraction suffixes it splits off.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Resolve a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``). Only the driver needs the file."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def _find_special_token_spans(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Sequence[str]
) -> list[tuple[int, int]]:
    content = data.tobytes()
    encoded = sorted(
        (token.encode() for token in special_tokens), key=len, reverse=True
    )
    if not any(token in content for token in encoded):
        return []
    pattern = re.compile(b"|".join(map(re.escape, encoded)))
    bounds = zip(offsets[:-1], offsets[1:], strict=True)
    return [
        match.span()
        for start, stop in bounds
        for match in pattern.finditer(content, start, stop)
    ]


def _mark_white_space_boundaries(
    boundaries: np.ndarray,
    hard_boundaries: np.ndarray,
    data: np.ndarray,
    is_space: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word, attaching it to the word if it is an ASCII space."""
    word_starts = (
        np.flatnonzero((is_space[:-1] > is_space[1:]) > hard_boundaries[1:-1]) + 1
    )
    last_space = word_starts - 1
    boundaries[word_starts] = data[last_space] != ord(" ")
    for _ in range(2):
        last_space -= data[last_space] >> 6 == 0b10
    boundaries[last_space] = True


def _mark_contraction_boundaries(
    boundaries: np.ndarray, hard_boundaries: np.ndarray, data: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & boundaries[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~hard_boundaries[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        boundaries[matches + 1] = False
        boundaries[matches + 1 + len(suffix)] = True


def pre_tokenize(
    texts: pa.Array, special_tokens: Sequence[str] = ()
) -> tuple[pa.Array, np.ndarray]:
    """Return the matches of ``SPLIT_PATTERN`` as bytes, and the offset of each text's first match.

    Matches cover the text without gaps, so only their start positions are needed. Each special token becomes
    a single pre-token, and the text on either side of it is split independently.
    """
    data, offsets = flatten_binary_array(texts)
    spans = _find_special_token_spans(data, offsets, special_tokens)
    hard_boundaries = np.zeros(len(data) + 1, bool)
    hard_boundaries[offsets] = hard_boundaries[
        [pos for span in spans for pos in span]
    ] = True

    classes = classify_bytes(data)
    boundaries = hard_boundaries.copy()
    boundaries[1:-1] |= classes[1:] != classes[:-1]
    _mark_white_space_boundaries(boundaries, hard_boundaries, data, classes == SPACE)
    _mark_contraction_boundaries(boundaries, hard_boundaries, data)
    for start, stop in spans:
        boundaries[start + 1 : stop] = False

    starts = np.flatnonzero(boundaries)
    return build_binary_array(data, starts), np.searchsorted(starts, offsets)
