"""Tests for toxicity scoring. All insults and surrounding text are synthetic."""

from collections import Counter
from functools import cache
from itertools import combinations
from math import exp, log, sqrt
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import toxicity
from tallyhouse.llm.string_kernel import DECAY, Landmarks
from tallyhouse.llm.toxicity import (
    MAX_SENTENCE_WORDS,
    Example,
    Sentences,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, collect_tuples

INSULTS = ["idiot", "stupid", "worthless", "moron"]


def make_toxic_sentence(insult, seed):
    tokens = words(seed, 9)
    tokens.insert(seed % 9, insult)
    return " ".join(tokens) + "."


def make_labelled_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "text string, toxic int", rows))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(make_toxic_sentence(INSULTS[n % 4], n), 1) for n in range(120)] + [
        (generate_text(n, 10), 0) for n in range(200, 500)
    ]
    return train_toxicity(
        make_labelled_df(spark, [*rows, *rows[:9], (None, 0), ("", 1), ("idiot", None)])
    )


@cache
def subsequence_weights(word):
    padded, weights = f"\0{word}\0", Counter()
    for indices in combinations(range(len(padded)), 3):
        if (skipped := indices[-1] - indices[0] - 2) <= 2:
            weights["".join(padded[i] for i in indices)] += DECAY**skipped
    return weights


def reference_kernel(word, other):
    def dot(a, b):
        return sum(
            weight * subsequence_weights(b)[key]
            for key, weight in subsequence_weights(a).items()
        )

    return (dot(word, other) / sqrt(dot(word, word) * dot(other, other))) ** 3


def test_kernel_and_nystroem_approximation_match_reference():
    landmark_words = ["idiot", "a", "aaaa", "zéro"]
    query_words = ["idiiot", "a", "aaaaaaa", "zxéro", "😀"]
    landmarks = Landmarks(landmark_words)
    expected = [[reference_kernel(a, b) for b in landmark_words] for a in query_words]
    kernel = landmarks.kernel(pa.array(query_words))
    whitening = landmarks.whitening()
    assert np.allclose(kernel, expected, atol=1e-6)
    assert np.allclose(
        kernel @ whitening @ (landmarks.kernel(landmarks.words) @ whitening).T,
        expected,
        atol=1e-5,
    )


def test_sentences_rejoin_words_split_by_separators():
    sentences = Sentences(
        pa.array(
            [
                "You I D I O T! An id-iot, no\ni.d.i.o.t",
                "",
                "x",
                "y",
                "ab " * MAX_SENTENCE_WORDS + "cd",
            ]
        )
    )
    assert sentences.text_offsets.tolist() == [0, 3, 3, 4, 5, 7]
    assert [
        set(sentence) for sentence in sentences.spelled(np.arange(7)).to_pylist()
    ] == [
        *(
            {"you", "idiot", *"idiot"},
            {"an", "id", "iot", "idiot", "no"},
            {"idiot", *"idiot"},
        ),
        *({"x"}, {"y"}, {"ab"}, {"cd"}),
    ]


def test_document_score_matches_reference(model):
    def reference_score(text):
        landmarks = list(
            zip(model.landmarks.words.to_pylist(), model.coefficients, strict=True)
        )
        sentences = [set(sentence.split()) for sentence in text.split(".") if sentence]
        sums = [
            sum(
                c * reference_kernel(word, landmark)
                for word in words
                for landmark, c in landmarks
            )
            for words in sentences
        ]
        top_scores = [
            min(total + model.bias, 1.5)
            for total in [*sorted(sums, reverse=True), 0, 0][:2]
        ]
        return 1 / (
            1
            + exp(
                -np.dot(
                    model.calibration, [*top_scores, log(max(len(sentences), 1)), 1]
                )
            )
        )

    texts = [
        " ".join(
            make_toxic_sentence(word, n)
            for word in ("idixot", "fine", "fine", "moron")[n:]
        )
        for n in range(5)
    ]
    assert np.allclose(
        model.scores(pa.array(texts)), [reference_score(text) for text in texts]
    )


def test_fit_minimizes_weighted_kernel_svm_objective():
    landmarks = [*INSULTS, "bane", "riko"]
    toxic = [
        Example([INSULTS[n % 4], *words(n, 3)], 1 / (n % 3 + 1)) for n in range(20)
    ]
    clean = [
        Example([*words(n, 4), "idiom"], 1 / (n % 2 + 1)) for n in range(30)
    ] + toxic[:1]
    classifier = toxicity.fit_sentence_classifier(toxic, clean, Landmarks(landmarks))

    kernel = np.array(
        [
            [
                sum(reference_kernel(word, landmark) for word in tokens)
                for landmark in landmarks
            ]
            for tokens, _ in toxic + clean
        ]
    )
    labels = np.repeat([1, -1], [len(toxic), len(clean)])
    slack = np.maximum(
        1 - labels * (kernel @ classifier.coefficients + classifier.bias), 0
    )
    neg_gradient = 2 * labels * slack * [weight for _, weight in toxic + clean]
    gram = np.array([[reference_kernel(a, b) for b in landmarks] for a in landmarks])
    assert np.allclose(
        [*neg_gradient @ kernel, neg_gradient.sum()],
        [*gram @ classifier.coefficients / 2, classifier.bias / 2],
        atol=1e-4,
    )


def test_near_duplicates_are_downweighted_not_dropped(spark):
    base_text = ". ".join(generate_text(n, 12) for n in range(30))
    rows = [(f"{base_text}. {n}", 1) for n in range(10)] + [
        (generate_text(n, 12), label) for n in (50, 51) for label in (0, 1)
    ]
    assert (
        collect_tuples(
            toxicity._build_weighted_sample(make_labelled_df(spark, rows * 2), 100),
            "weight",
        )
        == [(0.1,)] * 10 + [(1.0,)] * 4
    )


def test_detects_obfuscated_insults_in_unseen_sentences(spark, model):
    rng = Random(1)

    def insert_random_char(word):
        position = rng.randrange(1, len(word))
        return word[:position] + rng.choice(word + "q7") + word[position:]

    obfuscators = [
        str,
        str.upper,
        " ".join,
        ".".join,
        lambda word: f"{word[:2]}*{word[2:]}",
        insert_random_char,
    ]
    obfuscators += [
        "well,{},okay".format,
        "you-{}-face".format,
        lambda word: f"so,{word[:3]}-{word[3:]},no",
    ]
    rows = [
        (variant, make_toxic_sentence(obfuscate(INSULTS[n % 4]), 1000 + n))
        for variant, obfuscate in enumerate(obfuscators)
        for n in range(60)
    ]
    scores = collect_tuples(
        score_toxicity(
            make_documents_df(
                spark, rows + [(-1, generate_text(2000 + n, 10)) for n in range(200)]
            ),
            model,
        )
    )
    detection_rates = {
        variant: np.mean(
            [score >= 0.5 for doc_id, score in scores if doc_id == variant]
        )
        for variant in range(-1, len(obfuscators))
    }
    assert detection_rates.pop(-1) <= 0.01
    assert min(detection_rates.values()) >= 0.9, detection_rates


def test_edge_case_rows_score_low_and_trailing_insult_is_detected(spark, model):
    corpus = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (1, generate_text(1, 60_000) + " you idiot")]
    )
    scores = collect_tuples(score_toxicity(corpus, model))
    assert len(scores) == len(EDGE_CASE_ROWS) + 1
    assert all(
        0 <= score <= 1 and (score >= 0.5) == (doc_id == 1) for doc_id, score in scores
    )
    assert collect_tuples(drop_toxic(corpus, model)) == collect_tuples(
        make_documents_df(spark, EDGE_CASE_ROWS)
    )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [(), (0, None), (1,)])
def test_scores_are_constant_when_training_data_lacks_a_class(
    spark, side_by_side, labels
):
    def check(labels):
        scores = train_toxicity(
            make_labelled_df(spark, [("idiot", label) for label in labels])
        ).scores(pa.array(["idiot", ""]))
        assert scores[0] == scores[1] and (scores[0] >= 0.5) == (labels == (1,))

    side_by_side(check)
