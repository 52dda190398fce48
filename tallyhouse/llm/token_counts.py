"""Count tokens per document without materialising token ids."""

import json
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.blocks import Columns, map_batches
from tallyhouse.llm.documents import sanitize_text
from tallyhouse.llm.pretokens import pre_tokenize
from tallyhouse.llm.terms import HOT_TERMS, count_terms, sum_over_terms
from tallyhouse.sources.scratch import stage


def _get_special_tokens(tokenizer_json: str) -> list[str]:
    """Validate that the tokenizer splits text the same way as ``pre_tokenize``, and return its added tokens."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    uses_standard_split = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    has_token_flags = any(
        token[flag]
        for token in added_tokens
        for flag in ("single_word", "lstrip", "rstrip")
    )
    if (
        not uses_standard_split
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or has_token_flags
    ):
        raise ValueError(
            "only byte-level tokenizers that leave the text unchanged are supported"
        )
    return [token["content"] for token in added_tokens]


def _byte_unicode_mapping() -> dict[int, int]:
    """Map space and non-printable Latin-1 bytes to code points from 256 up, as byte-level vocabularies do."""
    non_printable = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    return {byte: 256 + i for i, byte in enumerate(non_printable)}


def _with_token_counts(
    distinct_terms: DataFrame, tokenizer_json: str, special_tokens: list[str]
) -> DataFrame:
    special_token_bytes = {token.encode() for token in special_tokens}
    byte_to_unicode = _byte_unicode_mapping()

    def count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokenize = Tokenizer.from_str(tokenizer_json).model.tokenize
        for batch in batches:
            counts = [
                (
                    1
                    if term in special_token_bytes
                    else len(
                        tokenize(term.decode("latin-1").translate(byte_to_unicode))
                    )
                )
                for term in batch["term"].to_numpy(zero_copy_only=False)
            ]
            yield {
                "term": batch["term"],
                "occurrences": batch["occurrences"],
                "n_tokens": counts,
            }

    return map_batches(
        distinct_terms,
        count_subwords,
        "term binary, occurrences bigint, n_tokens bigint",
    )


def count_tokens(
    documents: DataFrame, tokenizer_path: Path | str, max_hot_terms: int = HOT_TERMS
) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` for every row, matching the ``tokenizers`` library.

    BPE merges never cross pre-token boundaries, so a text's count is the sum over its pre-tokens. Each distinct
    pre-token in the corpus is tokenized once, and the counts are joined to each document's pre-token
    frequencies. A special token in the text counts as one token; none are added and no truncation is applied.

    Null and empty texts have zero bytes and zero tokens. Rows with null or duplicate ids are processed
    normally, long texts are counted in full, other columns are ignored, and empty input returns no rows.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    special_tokens = _get_special_tokens(tokenizer_json)

    def split(texts: pa.Array) -> list:
        return [pre_tokenize(texts, special_tokens)]

    texts = documents.select("doc_id", sanitize_text().alias("text"))
    distinct_terms = count_terms(
        texts.withColumn("marked", F.lit(False)), split, "binary"
    ).drop("marked")
    lexicon = stage(_with_token_counts(distinct_terms, tokenizer_json, special_tokens))
    return sum_over_terms(
        texts.withColumn("n_bytes", F.octet_length("text").cast("bigint")),
        split,
        lexicon,
        max_hot_terms,
    )
