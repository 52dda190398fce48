"""Toxicity scoring with a sentence-level SVM, using a subsequence kernel and Nyström landmarks.

The kernel of two sentences is the sum of the string kernels of their words. A sentence's margin is therefore a sum
over its words, and each distinct word is compared with the landmarks only once per batch. A text is scored by its
most toxic sentences (its witnesses), so an insult is not diluted by a long surrounding text.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
    split_rows_by_size,
)
from tallyhouse.llm.blocks import (
    Columns,
    build_binary_array,
    block_spans,
    flatten_binary_array,
    build_list_array,
    map_blocks,
)
from tallyhouse.llm.documents import sanitize_text
from tallyhouse.llm.string_kernel import Landmarks
from tallyhouse.llm.words import LETTER, OTHER, classify_bytes, find_runs
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.picks import first_per_key, top_per_key
from tallyhouse.operators.reshape import union_all
from tallyhouse.session import configure_session
from tallyhouse.sources.scratch import stage

EXAMPLES_PER_CLASS = 4000
NUM_LANDMARKS = 256
MAX_SENTENCE_WORDS = 32
_WITNESSES_PER_TEXT = 2
_NUM_REFITS = 2
# Margins are capped at this value so that plain insults do not push the threshold above obfuscated ones.
_CONFIDENT_MARGIN = 1.5
_NUM_SKETCHES = 3
_EXAMPLE_SCHEMA = "example bigint, toxic boolean, weight double"
_BLOCK_BYTES = 1 << 20
_ROWS_PER_BATCH = 2048
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?\n"))


def _candidate_word_spans(
    is_spelled_out: np.ndarray, is_punct_split: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last run index of each merge candidate: whole chains, and pairs split by punctuation."""
    chain_bounds = np.flatnonzero(
        np.diff(is_spelled_out | is_punct_split, prepend=False, append=False)
    )
    pair_starts = np.flatnonzero(is_punct_split > is_spelled_out)
    return np.append(chain_bounds[::2], pair_starts), np.append(
        chain_bounds[1::2], pair_starts + 1
    )


class Sentences:
    """Lower-cased texts tokenized into sentences, each a set of words. Sentences are split at ``MAX_SENTENCE_WORDS``.

    Every run of letters is a word. Runs that may be fragments of one word, as in "i d i o t" or "id-iot", are also
    merged, so a word is still detected when it is split up or joined to others with punctuation.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = flatten_binary_array(pc.utf8_lower(texts))
        classes = classify_bytes(data)
        starts, stops = find_runs(word_mask := classes >= LETTER, offsets)
        lengths = stops - starts
        gap_first = stops[:-1]
        gap_last = starts[1:] - 1
        first_runs = np.searchsorted(starts, offsets)
        is_boundary = np.zeros(len(starts) + 1, bool)
        is_boundary[first_runs] = True

        is_single_char = lengths == 1 + (data[starts] >= 0xC0)
        same_text = ~is_boundary[1:-1]
        is_spelled_out = (
            same_text
            & is_single_char[:-1]
            & is_single_char[1:]
            & (gap_first == gap_last)
        )
        is_punct_split = (
            same_text
            & (classes[gap_first] == OTHER)
            & (classes[gap_last] == OTHER)
            & (gap_last - gap_first < 2)
        )
        is_boundary[1:-1] |= (
            _ENDS_SENTENCE[data[gap_first]] | (data[gap_last] == ord("\n"))
        ) > (is_spelled_out | is_punct_split)
        bounds = np.flatnonzero(is_boundary)
        chunk_counts = -(-np.diff(bounds) // MAX_SENTENCE_WORDS)
        bounds = np.append(
            np.repeat(bounds[:-1], chunk_counts)
            + MAX_SENTENCE_WORDS * concat_ranges(0, chunk_counts),
            len(starts),
        )
        self.text_offsets = np.searchsorted(bounds, first_runs)

        letters, letter_offsets, (first, last) = (
            data[word_mask],
            lengths_to_offsets(lengths),
            _candidate_word_spans(is_spelled_out, is_punct_split),
        )
        merged_lengths = letter_offsets[last + 1] - letter_offsets[first]
        sentence_ids = offsets_to_row_indices(bounds)
        merged_words = build_binary_array(
            letters[concat_ranges(letter_offsets[first], merged_lengths)],
            lengths_to_offsets(merged_lengths),
        )
        encoded = (
            pa.concat_arrays(
                [build_binary_array(letters, letter_offsets), merged_words]
            )
            .view(pa.string())
            .dictionary_encode()
        )
        packed_keys = np.sort(
            np.append(sentence_ids, sentence_ids[first]) << 32
            | encoded.indices.to_numpy()
        )
        packed_keys = packed_keys[run_offsets(packed_keys)[:-1]]
        self.words = pa.DictionaryArray.from_arrays(
            packed_keys.astype(np.int32), encoded.dictionary
        )
        self.word_offsets = np.searchsorted(packed_keys, np.arange(len(bounds)) << 32)

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the sentences at ``indices`` as lists of words."""
        word_lists = pa.ListArray.from_arrays(
            self.word_offsets.astype(np.int32), self.words
        ).take(indices)
        return pa.ListArray.from_arrays(
            word_lists.offsets, word_lists.flatten().dictionary_decode()
        )


class Example(NamedTuple):
    """A training sentence and its sample weight."""

    words: list[str]
    weight: float = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A kernel SVM with a logistic calibration that maps a text's features to a probability."""

    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float = 0.0
    calibration: tuple[float, ...] = (0.0,) * (_WITNESSES_PER_TEXT + 2)

    def word_values(self, words: pa.Array) -> np.ndarray:
        """Return each word's contribution to the margin of its sentence."""
        return self.landmarks.combine(words, self.coefficients)

    def witnesses(
        self, sentences: Sentences, word_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of each text's most toxic sentences (padded with -1) and its calibration features.

        ``word_scores`` has one entry per distinct word. The features are the capped margins of those sentences and the
        log sentence count, since a longer clean text is more likely to contain a false-positive word.
        """
        margins = row_sums(
            word_scores[sentences.words.indices.to_numpy()], sentences.word_offsets
        )
        order = np.append(
            np.lexsort((-margins, offsets_to_row_indices(sentences.text_offsets))), -1
        )
        positions = sentences.text_offsets[:-1, None] + np.arange(_WITNESSES_PER_TEXT)
        top_indices = order[
            np.where(positions < sentences.text_offsets[1:, None], positions, -1)
        ]
        log_length = np.log(np.maximum(np.diff(sentences.text_offsets), 1))
        return top_indices, np.column_stack(
            (
                np.minimum(
                    np.append(margins, 0)[top_indices] + self.bias, _CONFIDENT_MARGIN
                ),
                log_length,
            )
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability, tokenizing in small blocks but scoring each distinct word once."""
        blocks = [
            Sentences(texts[start:stop])
            for start, stop in block_spans(texts, _BLOCK_BYTES) or [(0, 0)]
        ]
        dictionaries = [block.words.dictionary for block in blocks]
        words = pa.concat_arrays(dictionaries).dictionary_encode()
        word_scores = self.word_values(words.dictionary)[words.indices.to_numpy()]
        scores_by_block = np.split(
            word_scores, lengths_to_offsets(list(map(len, dictionaries)))[1:-1]
        )
        features = np.concatenate(
            [
                self.witnesses(*pair)[1]
                for pair in zip(blocks, scores_by_block, strict=True)
            ]
        )
        return _logistic(_with_intercept(features) @ self.calibration)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _with_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack((features, np.ones(len(features), features.dtype)))


def _squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return -2 * np.maximum(1 - margins, 0), 2.0 * (margins < 1)


def _log_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    error_prob = _logistic(-margins)
    return -error_prob, error_prob * (1 - error_prob)


def _fit_linear_model(
    features: np.ndarray,
    is_positive: np.ndarray,
    sample_weights: np.ndarray,
    loss: Callable,
    penalty: float,
) -> np.ndarray:
    """Fit a weighted, L2-regularized linear model by Newton's method and return its weights, intercept last."""
    signs = np.where(is_positive, 1.0, -1.0)[:, None]
    weights = np.zeros(features.shape[1] + 1)
    for _ in range(50):
        gradient = penalty * weights
        hessian = penalty * np.eye(len(weights))
        for start in range(0, len(features), _ROWS_PER_BATCH):
            batch = slice(start, start + _ROWS_PER_BATCH)
            signed = _with_intercept(features[batch]) * signs[batch]
            slope, curvature = sample_weights[batch] * loss(signed @ weights)
            gradient += slope @ signed
            hessian += (
                signed[curvature > 0].T
                * curvature[curvature > 0]
                @ signed[curvature > 0]
            )
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_sentence_classifier(
    toxic: list[Example], clean: list[Example], landmarks: Landmarks
) -> ToxicityModel:
    """Fit an uncalibrated SVM on labelled sentences."""
    sentences = pa.array(
        [example.words for example in toxic + clean], pa.list_(pa.string())
    )
    sample_weights = np.array([example.weight for example in toxic + clean])
    offsets = sentences.offsets.to_numpy()
    whitening = landmarks.whitening()
    features = np.zeros((len(sentences), whitening.shape[1]), np.float32)
    for start, stop in split_rows_by_size(offsets, 2 * _ROWS_PER_BATCH):
        words = sentences[start:stop].flatten().dictionary_encode()
        kernel = landmarks.kernel(words.dictionary)[words.indices.to_numpy()]
        features[start:stop] = (
            row_sums(kernel, offsets[start : stop + 1] - offsets[start]) @ whitening
        )
    *weights, bias = _fit_linear_model(
        features,
        np.arange(len(sentences)) < len(toxic),
        sample_weights,
        _squared_hinge,
        penalty=0.5,
    )
    return ToxicityModel(landmarks, whitening @ weights, bias)


def _limit_per_class(df: DataFrame, order: Column, count: int) -> DataFrame:
    """Keep at most ``count`` rows per label, which makes the result safe to broadcast."""
    class_dfs = (
        df.filter(condition).orderBy(order).limit(count)
        for condition in ("toxic", "NOT toxic")
    )
    return F.broadcast(union_all(class_dfs))


def sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    examples_per_class: int = EXAMPLES_PER_CLASS,
) -> DataFrame:
    """Return ``(text, toxic)`` rows for a sample of the ``(doc_id, toxic)`` labels, without shuffling the corpus."""
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("boolean")).dropna().distinct()
    )
    sampled_labels = _limit_per_class(
        valid_labels, F.xxhash64("doc_id"), examples_per_class
    )
    return stage(
        documents.select("doc_id", "text").join(sampled_labels, "doc_id").drop("doc_id")
    )


def _build_weighted_sample(
    labelled_texts: DataFrame, examples_per_class: int
) -> DataFrame:
    """Sample distinct texts from each class in hash order and add a ``weight`` column.

    Near-duplicates share one unit of weight; otherwise all their words would look discriminative. They are counted as
    texts with the same passage MinHash. Taking the median over several hashes limits the effect of one shared line.
    """
    examples = labelled_texts.select(
        sanitize_text().alias("text"), F.col("toxic").cast("boolean")
    )
    examples = examples.withColumn("example", F.xxhash64("text", "toxic"))
    sampled_keys = _limit_per_class(
        examples.select("toxic", "example").distinct(),
        F.col("example"),
        examples_per_class,
    )
    sample = stage(
        first_per_key(
            examples.join(sampled_keys, ["toxic", "example"], "left_semi"),
            ["example"],
            ["example"],
        )
    )

    def count_near_duplicates(salt: int) -> Column:
        passages = F.regexp_extract_all("text", F.lit(r"[^.\n]{30,}"), 0)
        min_hash = F.array_min(
            F.transform(passages, lambda passage: F.xxhash64(F.lit(salt), passage))
        )
        return F.count("*").over(
            Window.partitionBy("toxic", F.coalesce(min_hash, "example"))
        )

    median = F.sort_array(F.array(*map(count_near_duplicates, range(_NUM_SKETCHES))))[
        _NUM_SKETCHES // 2
    ]
    return sample.join(
        F.broadcast(stage(sample.select("example", (1 / median).alias("weight")))),
        "example",
    )


def _toxic_share() -> Column:
    """Return an aggregate expression for the weighted fraction of toxic examples."""
    return F.sum(F.col("weight") * F.col("toxic").cast("int")) / F.sum("weight")


def _select_discriminative_words(
    sample: DataFrame, toxic_share: float, count: int
) -> list[str]:
    """Return the words that most often rank among a toxic text's top three by association with the toxic label."""

    def explode_distinct_words(block: pa.RecordBatch) -> Iterator[Columns]:
        sentences = Sentences(block["text"])
        text_indices = offsets_to_row_indices(
            sentences.word_offsets[sentences.text_offsets]
        )
        packed_keys = pc.unique(
            text_indices << 32 | sentences.words.indices.to_numpy()
        ).to_numpy()
        row_indices = packed_keys >> 32
        words = sentences.words.dictionary.take(packed_keys & 0xFFFFFFFF)
        yield {
            name: block[name].take(row_indices)
            for name in ("example", "toxic", "weight")
        } | {"word": words}

    occurrences = map_blocks(
        sample, explode_distinct_words, f"{_EXAMPLE_SCHEMA}, word string", _BLOCK_BYTES
    )
    # Round so that floating-point summation order does not affect ties.
    support = F.round(F.sum("weight"), 9)
    association = F.round((_toxic_share() - toxic_share) ** 3 * F.sqrt(support), 9)
    candidates = (
        occurrences.groupBy("word").agg(association.alias("bias")).filter("bias > 0")
    )
    toxic_occurrences = join_dimension(
        occurrences.filter("toxic"), candidates, "word", "inner"
    )
    top_words = top_per_key(toxic_occurrences, ["example"], [F.desc("bias"), "word"], 3)
    votes = (
        top_words.groupBy("word", "bias")
        .agg(support.alias("votes"))
        .orderBy(F.desc("votes"), F.desc("bias"), "word")
    )
    return [row.word for row in votes.limit(count).collect()]


def _collect_witnesses(sample: DataFrame, model: ToxicityModel) -> pa.Table:
    """Collect each example's label, weight, two most toxic ``sentences`` and calibration features (``evidence``)."""

    def extract_witnesses(block: pa.RecordBatch) -> Iterator[Columns]:
        sentences = Sentences(block["text"])
        top_indices, features = model.witnesses(
            sentences, model.word_values(sentences.words.dictionary)
        )
        offsets = lengths_to_offsets((top_indices >= 0).sum(axis=1)).astype(np.int32)
        top_sentences = pa.ListArray.from_arrays(
            offsets, sentences.spelled(top_indices[top_indices >= 0])
        )
        yield {
            "example": block["example"],
            "toxic": block["toxic"],
            "weight": block["weight"],
            "sentences": top_sentences,
            "evidence": build_list_array(features),
        }

    schema = (
        f"{_EXAMPLE_SCHEMA}, sentences array<array<string>>, evidence array<double>"
    )
    return (
        map_blocks(sample, extract_witnesses, schema, _BLOCK_BYTES)
        .toArrow()
        .sort_by("example")
    )


def _to_sentence_examples(witnesses: pa.Table, is_toxic: bool) -> list[Example]:
    rows = (
        witnesses.filter(pc.equal(witnesses["toxic"], is_toxic))
        .select(["sentences", "weight"])
        .to_pylist()
    )
    return [Example(words, row["weight"]) for row in rows for words in row["sentences"]]


def _find_most_toxic_words(
    sentences: list[Example], model: ToxicityModel
) -> list[tuple[float, str, float]]:
    """Return ``(margin contribution, word, sentence weight)`` for the most toxic word of each sentence."""
    vocabulary = pa.array(
        sorted({word for sentence in sentences for word in sentence.words}), pa.string()
    )
    word_scores = dict(
        zip(vocabulary.to_pylist(), model.word_values(vocabulary), strict=True)
    )
    return [
        (*max((word_scores[word], word) for word in words), weight)
        for words, weight in sentences
    ]


def _find_false_positive_words(
    clean: list[Example], model: ToxicityModel, count: int
) -> list[str]:
    """Return the words that most often make clean text look toxic. As landmarks, they become separable from insults."""
    error_by_word = Counter()
    landmark_words = set(model.landmarks.words.to_pylist())
    for score, word, weight in _find_most_toxic_words(clean, model):
        error_by_word[word] += weight * max(score, 0) ** 2
    return [
        word for word, _ in error_by_word.most_common() if word not in landmark_words
    ][:count]


def _generate_obfuscated_examples(
    toxic: list[Example], model: ToxicityModel
) -> list[Example]:
    """Build single-word examples that mimic filter evasion by inserting a letter into words that make sentences toxic."""
    rng, obfuscated = Random(0), []
    for score, word, weight in _find_most_toxic_words(toxic, model):
        if score + model.bias > 0 and len(word) > 1:
            position = rng.randrange(1, len(word))
            letter = rng.choice(word[position - 1 : position + 1] + "qx")
            obfuscated.append(
                Example([word[:position] + letter + word[position:]], weight)
            )
    return obfuscated


def train_toxicity(
    labelled_texts: DataFrame,
    examples_per_class: int = EXAMPLES_PER_CLASS,
    num_landmarks: int = NUM_LANDMARKS,
) -> ToxicityModel:
    """Train a toxicity model on ``(text, toxic)`` rows, sampling at most ``examples_per_class`` per label.

    A text may be one sentence or a whole document. A document's label is assigned to its most toxic sentences, which
    Spark reselects after each fit (multiple-instance learning); only these sentences are collected. Half of the
    landmarks are words typical of toxic texts, and half are harmless words that resemble them.

    Unlabelled rows are ignored, and duplicate rows count once. A text with both labels is an example of each class,
    and ties between sentences go to the earlier one. If either class is missing, the model gives every text
    the same score, which is below 0.5 unless all examples are toxic.
    """
    configure_session(labelled_texts.sparkSession)
    sample = _build_weighted_sample(labelled_texts, examples_per_class)
    toxic_share = sample.agg(_toxic_share()).first()[0] or 0.0
    toxic_words = _select_discriminative_words(sample, toxic_share, num_landmarks // 2)
    model = ToxicityModel(
        Landmarks(toxic_words), 1 / np.sqrt(np.arange(len(toxic_words)) + 10)
    )
    if not toxic_words:
        return replace(
            model,
            calibration=(*model.calibration[:-1], 3.0 if toxic_share == 1 else -3.0),
        )

    witnesses, clean = _collect_witnesses(sample, model), []
    for _ in range(_NUM_REFITS):
        toxic, clean = _to_sentence_examples(
            witnesses, True
        ), clean + _to_sentence_examples(witnesses, False)
        base_model = fit_sentence_classifier(toxic, clean, Landmarks(toxic_words))
        false_positives = _find_false_positive_words(
            clean, base_model, num_landmarks - len(toxic_words)
        )
        # Balance the obfuscated examples with single clean words, or the model would learn that short means toxic.
        obfuscated = _generate_obfuscated_examples(toxic, base_model)
        clean_unigrams = [
            Example(words[-1:], weight) for words, weight in clean[: len(obfuscated)]
        ]
        model = fit_sentence_classifier(
            toxic + obfuscated,
            clean + clean_unigrams,
            Landmarks(toxic_words + false_positives),
        )
        witnesses = _collect_witnesses(sample, model)

    features = np.array(witnesses["evidence"].to_pylist())
    is_toxic = witnesses["toxic"].to_numpy()
    # A full sample is class-balanced. Reweight smaller ones to match, so scores are comparable across sample sizes.
    balanced_weights = witnesses["weight"].to_numpy() / np.where(
        is_toxic, 2 * toxic_share, 2 - 2 * toxic_share
    )
    return replace(
        model,
        calibration=tuple(
            _fit_linear_model(
                features, is_toxic, balanced_weights, _log_loss, penalty=0.1
            )
        ),
    )


def toxicity_probability(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that the text is toxic. It does not depend on other rows or columns."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return score(sanitize_text(text))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for every row, without a shuffle.

    Null and empty texts are scored as an empty sentence, and long texts are not truncated. Rows with null or
    duplicate ids are scored like any other, other columns are ignored, and empty input returns no rows.
    """
    configure_session(documents.sparkSession)
    return documents.select(
        "doc_id", toxicity_probability("text", model).alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    configure_session(documents.sparkSession)
    return documents.filter(toxicity_probability("text", model) < threshold)
