"""Detect license names and notices with an exact set-similarity join between text blocks and templates.

The join uses prefix filtering, with words ordered by document frequency, rarest first. A matching block must contain
one of the template's first few words, so only that prefix is indexed and common words generate no candidates.
Everything runs as built-in DataFrame functions, and only the matches are shuffled.
"""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import prevent_inlining, decode, null_to_empty_array
from tallyhouse.llm.documents import select_key_and_text
from tallyhouse.llm.license_templates import (
    TEMPLATES,
    WORD_PATTERN,
    Template,
    make_passage_templates,
)
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.picks import first_per_key
from tallyhouse.sources.scratch import stage

# Blocks start every STRIDE words and span twice that, so any passage of up to STRIDE words fits within one block.
STRIDE = 48
# Limits the word counts collected to the driver and the size of the broadcast index.
MAX_TEMPLATE_WORDS = 50_000
_OOV_TOKEN = ""


def _tokenize_documents(
    documents: DataFrame, templates: Sequence[Template], stride: int
) -> DataFrame:
    """Tokenize each ``document`` into ``words``. Out-of-vocabulary words never match and are blanked to save space."""
    lengths = [len(template.words) for template in templates]
    if not lengths or max(lengths) > stride or sum(lengths) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"templates are needed, of at most {stride} words each and {MAX_TEMPLATE_WORDS} in all"
        )
    vocabulary = sorted({word for template in templates for word in template.words})
    words = F.regexp_extract_all(
        F.translate("text", ascii_uppercase, ascii_lowercase), F.lit(WORD_PATTERN), 0
    )
    tokens = F.transform(
        words, lambda word: F.when(word.isin(vocabulary), word).otherwise(_OOV_TOKEN)
    )
    return stage(
        select_key_and_text(documents).select("document", tokens.alias("words"))
    )


def _sort_by_document_frequency(
    tokenized: DataFrame, templates: Sequence[Template]
) -> list[str]:
    """Sort the template vocabulary by descending document frequency. A word's one-based position is its *rarity*."""
    document_words = tokenized.select(
        F.explode(F.array_distinct("words")).alias("word")
    )
    frequencies = dict(document_words.groupBy("word").count().collect())
    vocabulary = {word for template in templates for word in template.words}
    return sorted(vocabulary, key=lambda word: (-frequencies.get(word, 0), word))


def _build_prefix_index(
    spark: SparkSession, templates: Sequence[Template], order: Sequence[str]
) -> DataFrame:
    """Return one row for each of a template's k + 1 rarest words, where a matching block may be missing k words."""
    rarity = {word: rank for rank, word in enumerate(order, 1)}
    records = [
        {
            "template": template_id,
            "label": template.label,
            "needed": template.needed,
            "wanted": sorted({rarity[word] for word in template.words}, reverse=True),
            "phrase": template.words if template.is_phrase else None,
        }
        for template_id, template in enumerate(templates)
    ]
    schema = "array<struct<template: int, label: string, needed: int, wanted: array<bigint>, phrase: array<string>>>"
    templates_df = spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(records)), schema))
    )
    prefix = F.slice("wanted", 1, F.size("wanted") - F.col("needed") + 1)
    return templates_df.select("*", F.explode(prefix).alias("rarity"))


def _split_into_blocks(
    tokenized: DataFrame, order: Sequence[str], stride: int
) -> DataFrame:
    """Return overlapping blocks with their ``start``, ``words`` and ``held`` (distinct word rarities, descending)."""
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(stride)
    )
    windows = F.transform(
        starts, lambda start: F.struct(start, F.slice("words", start + 1, 2 * stride))
    )
    blocks = tokenized.select("document", F.inline(windows).alias("start", "words"))
    # array_position is a linear scan, but the most frequently looked-up words come first.
    vocabulary = F.split(F.lit(" ".join(order)), " ")
    distinct_words = F.array_distinct(F.array_remove("words", _OOV_TOKEN))
    rarities = F.sort_array(
        F.transform(distinct_words, lambda word: F.array_position(vocabulary, word)),
        asc=False,
    )
    return blocks.withColumn("held", prevent_inlining(rarities))


def _phrase_starts(stride: int) -> Column:
    """Return the phrase's start positions in the first half of the block. The next block covers the second half."""

    def matches_at(position: Column) -> Column:
        return F.slice(
            "words", position - F.col("start") + 1, F.size("phrase")
        ) == F.col("phrase")

    return F.filter(F.sequence("start", F.col("start") + stride - 1), matches_at)


def _match_templates(
    tokenized: DataFrame, templates: Sequence[Template], stride: int
) -> DataFrame:
    vocabulary = _sort_by_document_frequency(tokenized, templates)
    min_overlap = F.col("needed")
    probes = _split_into_blocks(tokenized, vocabulary, stride).select(
        "*", F.posexplode("held").alias("place", "rarity")
    )
    candidates = probes.join(
        F.broadcast(_build_prefix_index(tokenized.sparkSession, templates, vocabulary)),
        "rarity",
    )

    length_filter = F.size("held") >= min_overlap
    # A pair is only counted at its rarest shared word, so all other shared words must come after it in ``held``.
    positional_filter = F.size("held") - F.col("place") >= min_overlap
    filtered = candidates.filter(length_filter & positional_filter)
    overlaps = filtered.withColumn(
        "common", prevent_inlining(F.array_intersect("wanted", "held"))
    )
    verified = overlaps.filter(
        (F.size("common") >= min_overlap) & (F.array_max("common") == F.col("rarity"))
    )

    starts = F.when(F.isnull("phrase"), F.array("start")).otherwise(
        _phrase_starts(stride)
    )
    containment = (F.size("common") / F.size("wanted")).alias("containment")
    matches = verified.select(
        "document", "template", "label", F.explode(starts).alias("word"), containment
    )
    return matches.withColumn("word", F.col("word").cast("bigint")).distinct()


def find_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    stride: int = STRIDE,
) -> DataFrame:
    """Return the raw similarity join matches as ``(doc_id, template, label, word, containment)``.

    Emits one row per matching block and template, and one per phrase occurrence. ``template`` is the zero-based
    template index, and ``word`` is the zero-based word offset of the block or phrase. Documents are deduplicated by
    id and text.
    """
    matches = _match_templates(
        _tokenize_documents(documents, templates, stride), templates, stride
    )
    return matches.select("document.doc_id", *matches.columns[1:])


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    stride: int = STRIDE,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, sorted ``labels``, ``score`` and ``matches`` for every input row.

    Each match aggregates one template's ``find_licenses`` rows into ``(template, label, places, first_word, last_word,
    containment)``. The score is the maximum containment, or 0 if nothing matches. Only A-Z are lowercased, and every
    non-alphanumeric ASCII character is a word delimiter, so notices match across line breaks and comment markers.

    Null and empty texts have no words or labels, and long texts are not truncated. Tied templates are all reported.
    Rows with null or duplicate ids are scanned normally, and duplicate rows each get a result. Other columns are
    ignored, and empty input returns no rows.
    """
    tokenized = _tokenize_documents(documents, templates, stride)
    by_template = _match_templates(tokenized, templates, stride).groupBy(
        "document", "template", "label"
    )
    by_template = by_template.agg(
        F.count("*").alias("places"),
        F.min("word").alias("first_word"),
        F.max("word").alias("last_word"),
        F.max("containment").alias("containment"),
    )
    sorted_matches = F.sort_array(
        F.collect_list(F.struct(*by_template.columns[1:]))
    ).alias("matches")
    word_counts = tokenized.select(
        "document", F.size("words").cast("bigint").alias("n_words")
    )
    matches = null_to_empty_array("matches")
    return join_dimension(
        word_counts, by_template.groupBy("document").agg(sorted_matches), "document"
    ).select(
        "document.doc_id",
        "n_words",
        F.sort_array(F.array_distinct(matches["label"])).alias("labels"),
        F.coalesce(F.array_max(matches["containment"]), F.lit(0.0)).alias("score"),
        matches.alias("matches"),
    )


def _with_text_span(match: Column) -> Column:
    """Return the match with its span in ``text``, using ``word_sizes`` and ``gap_sizes`` (the gap before each word)."""

    def char_offset(num_words: Column, num_gaps: Column) -> Column:
        sizes = F.concat(
            F.slice("word_sizes", 1, num_words.cast("int")),
            F.slice("gap_sizes", 1, num_gaps.cast("int")),
        )
        return F.aggregate(sizes, F.lit(0), lambda acc, size: acc + size)

    end_word = F.least(match["word"] + match["words"], F.size("word_sizes"))
    start = char_offset(match["word"], match["word"] + 1)
    end = char_offset(end_word, end_word)
    span = {
        "start": start,
        "end": end,
        "excerpt": F.substr("text", start + 1, end - start),
    }
    fields = {name: match[name] for name in ("template", "label", "containment")} | span
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def extract_license_evidence(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    stride: int = STRIDE,
) -> DataFrame:
    """Return the matched text for each label as ``(doc_id, template, label, containment, start, end, excerpt)``.

    Emits one row per document and matching template, with the original text of the phrase or of the block with the
    highest containment. Ties go to the earliest match. ``start`` and ``end`` (exclusive) are code point offsets.

    Null and empty texts produce no rows, and long texts are not truncated. Documents are deduplicated by id and text.
    Other columns are ignored, and empty input returns no rows.
    """
    matches = _match_templates(
        _tokenize_documents(documents, templates, stride), templates, stride
    )
    best_matches = first_per_key(
        matches, ["document", "template"], [F.desc("containment"), "word"]
    )
    span_lengths = F.lit(
        [
            len(template.words) if template.is_phrase else 2 * stride
            for template in templates
        ]
    )
    match = F.struct(
        *matches.columns[1:], F.get(span_lengths, "template").alias("words")
    )
    by_document = best_matches.groupBy("document").agg(
        F.collect_list(match).alias("matches")
    )

    lowercased = F.translate("text", ascii_uppercase, ascii_lowercase)
    text_parts = {
        "word_sizes": F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0),
        "gap_sizes": F.split(lowercased, WORD_PATTERN),
    }
    matched_docs = join_dimension(
        select_key_and_text(documents), by_document, "document", "inner"
    )
    for name, parts in text_parts.items():
        matched_docs = matched_docs.withColumn(
            name, prevent_inlining(F.transform(parts, F.length))
        )
    excerpts = matched_docs.select(
        "document", F.inline(F.transform("matches", _with_text_span))
    ).distinct()
    return excerpts.select("document.doc_id", *excerpts.columns[1:])


def find_license_copies(
    documents: DataFrame, license_texts: Mapping[str, str], min_coverage: float = 0.5
) -> DataFrame:
    """Find documents that reproduce one of ``license_texts``, a mapping from label to full (possibly long) text.

    Each license is split into passages for the join. Returns ``(doc_id, label, coverage, first_word, last_word)``
    where ``coverage``, the fraction of the license's passages found in the document, is at least ``min_coverage``.
    ``first_word`` and ``last_word`` are the start offsets of the first and last matching blocks. Coverage
    distinguishes a full copy from a quotation or a related license with shared clauses.

    Null and empty texts produce no rows, and long texts are not truncated. Tied licenses are all reported. Documents
    are deduplicated by id and text, and a repeated passage counts once. Other columns are ignored.
    """
    templates = [
        passage
        for label, text in license_texts.items()
        for passage in make_passage_templates(label, text, STRIDE)
    ]
    passage_counts = Counter(template.label for template in templates)
    matches = _match_templates(
        _tokenize_documents(documents, templates, STRIDE), templates, STRIDE
    )
    by_license = matches.groupBy("document", "label").agg(
        (F.count_distinct("template") / decode("label", passage_counts)).alias(
            "coverage"
        ),
        F.min("word").alias("first_word"),
        F.max("word").alias("last_word"),
    )
    return by_license.filter(F.col("coverage") >= min_coverage).select(
        "document.doc_id", *by_license.columns[1:]
    )
