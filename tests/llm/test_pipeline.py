"""End-to-end pipeline tests on a synthetic corpus with one targeted case per stage."""

import hashlib

import pytest

import corpus_pipeline
from tallyhouse.llm.documents import SCHEMAS
from tallyhouse.sources.scratch import stage
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.llm.test_toxicity import INSULTS, make_toxic_sentence
from tests.support import make_df, collect_tuples

TOXIC = [(n, make_toxic_sentence(INSULTS[n % 4], n)) for n in range(100, 160)]
CLEAN = [(n, generate_text(n, 12)) for n in range(200, 300)]
SYNTHETIC_DOCUMENTS = [
    (1, f"{generate_text(1)}\nAll rights reserved by the authors."),
    (2, f"{generate_text(2)}\nAll rights reserved by the author"),
    (3, generate_text(1)),
    (4, generate_text(4, 200)),
    (5, generate_text(4, 200) + " with a new ending"),
    (6, f"{generate_text(6)} {generate_text(77, 20)}"),
    (7, f"{generate_text(7)} stupid moron"),
]


def write_corpus(spark, output_dir, rows):
    labels = [
        (n, None, int((n, text) in TOXIC))
        for n, text in rows
        if (n, text) in TOXIC + CLEAN
    ]
    make_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    ).write.parquet(f"{output_dir}/documents.parquet")
    make_df(spark, SCHEMAS["labels"], labels).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    make_df(spark, SCHEMAS["benchmark"], [(1, generate_text(77, 20))]).write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    source_dir = write_corpus(
        spark, tmp_path, SYNTHETIC_DOCUMENTS + TOXIC + CLEAN + EDGE_CASE_ROWS
    )
    docs_df, removed_ids = spark.read.parquet(f"{source_dir}/documents.parquet"), {}
    *filters, (_, encode) = corpus_pipeline.STAGES
    for name, apply_stage in filters:
        filtered_df = stage(apply_stage(spark, docs_df, source_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        removed_ids[name] = {
            doc_id
            for (doc_id,) in set(collect_tuples(docs_df, "doc_id"))
            - set(collect_tuples(filtered_df, "doc_id"))
        }
        docs_df = filtered_df

    assert removed_ids == {
        "toxicity": {7, *dict(TOXIC)},
        "line_dedup": {3},
        "near_dedup": {5, 9001, 9002, 9003},
        "decontamination": {6},
    }
    assert collect_tuples(docs_df.filter("doc_id = 2"), "text", "n_chars") == [
        (generate_text(2), len(generate_text(2)))
    ]
    digests = sorted(
        (hashlib.sha256((text or "").encode()).hexdigest(),)
        for (text,) in collect_tuples(docs_df, "text")
    )
    assert (
        collect_tuples(encode(spark, docs_df, source_dir), "decoded_sha256") == digests
    )


@pytest.mark.parametrize("rows", [[], CLEAN[:2]])
def test_run_passes_empty_and_clean_corpora_through(
    spark, tmp_path, side_by_side, rows
):
    def check(rows):
        result_df = corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path / str(len(rows)), rows)
        )
        assert collect_tuples(result_df, "doc_id") == [(doc_id,) for doc_id, _ in rows]

    side_by_side(check)
