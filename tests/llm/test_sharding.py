import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyhouse.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, sort_rows, generate_text
from tests.support import collect_tuples

ROWS = [(n, generate_text(n, 10 + n % 90)) for n in range(300)]


def split_recursively(entries, limit, prefix=""):
    """Reference implementation of extendible hashing over ``(bits, doc_id, n_bytes)`` entries."""
    total_bytes = sum(size for _, _, size in entries)
    if total_bytes <= limit or len({bits for bits, _, _ in entries}) == 1:
        return [
            (doc_id, size, f"s{prefix}", len(prefix), total_bytes)
            for _, doc_id, size in entries
        ]
    buckets = {
        prefix + bit: [entry for entry in entries if entry[0][len(prefix)] == bit]
        for bit in "01"
    }
    return [
        row
        for child_prefix, bucket in buckets.items()
        for row in split_recursively(bucket, limit, child_prefix)
    ]


@pytest.mark.parametrize("limit", [700, 20_000, 10**9])
def test_only_oversized_buckets_split(spark, side_by_side, limit):
    def check(limit):
        corpus = make_documents_df(
            spark, ROWS + EDGE_CASE_ROWS + [(7, generate_text(7))] * 150
        )
        id_hash_expr = "if(doc_id IS NULL, xxhash64(text), xxhash64(doc_id))"
        hashes = corpus.selectExpr(
            id_hash_expr, f"xxhash64({id_hash_expr}, text)", "doc_id", "text"
        ).collect()
        entries = [
            (
                f"{id_hash % 2**64:064b}"[:32] + f"{row_hash % 2**64:064b}"[:30],
                doc_id,
                len((text or "").encode()),
            )
            for id_hash, row_hash, doc_id, text in hashes
        ]
        assert collect_tuples(assign_shards(corpus, limit)) == sort_rows(
            split_recursively(entries, limit)
        )

    side_by_side(check)


def test_write_shards_preserves_rows_respects_size_limit_and_rejects_overwrite(
    spark, tmp_path
):
    corpus = make_documents_df(spark, ROWS)
    output_dir = tmp_path / "shards"
    records = write_shards(corpus, str(output_dir), 20_000)
    assert collect_tuples(records.select("row.*")) == collect_tuples(corpus)
    sizes = dict(
        collect_tuples(records.groupBy("shard").agg(F.sum(F.octet_length("row.text"))))
    )
    assert len(sizes) > 4 and max(sizes.values()) <= 20_000
    assert {path.name for path in output_dir.glob("shard=*")} == {
        f"shard={name}" for name in sizes
    }
    with pytest.raises(AnalysisException):
        write_shards(corpus, str(output_dir))


def test_empty_table(spark, tmp_path):
    assert (
        write_shards(make_documents_df(spark, []), str(tmp_path / "shards")).collect()
        == []
    )


def test_distinct_texts_with_same_doc_id_are_split_across_shards(spark):
    shards = assign_shards(
        make_documents_df(spark, [(1, f"{i:0100}") for i in range(50)]), max_bytes=1000
    )
    sizes = [size for _, size in shards.groupBy("shard").sum("n_bytes").collect()]
    assert sum(sizes) == 5000 and max(sizes) <= 1000
