"""Compare extendible hashing with a reference implementation that splits buckets recursively."""

from collections import Counter

from pyspark.sql.functions import lit, octet_length, xxhash64

from tests.compare import get_physical_plan, collect_rows
from tests.llm.samples import make_edge_case_documents, create_documents_df
from tillframe.llm import jobs, sharding

HASH_BY = ["doc_id", "text"]


def build_shard_directory(docs, max_bytes):
    return sharding.build_directory(docs, HASH_BY, octet_length("text"), max_bytes)


def split_shards_recursively(rows, max_bytes, prefix=""):
    total_bytes = sum(row_bytes for _, row_bytes in rows)
    if total_bytes > max_bytes and len({hash_bits for hash_bits, _ in rows}) > 1:
        for child_prefix in (f"{prefix}0", f"{prefix}1"):
            yield from split_shards_recursively(
                [r for r in rows if r[0].startswith(child_prefix)],
                max_bytes,
                child_prefix,
            )
    elif rows:
        yield int(f"1{prefix}", 2), len(prefix), prefix, len(
            rows
        ), total_bytes, total_bytes > max_bytes


def test_splits_only_oversized_buckets(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(sharding, "BITS_PER_PASS", 3)
    docs = create_documents_df(
        spark, [*make_edge_case_documents(), *[(600, "x" * 600)] * 3]
    )
    hashed_rows = collect_rows(docs.select(xxhash64(*HASH_BY), octet_length("text")))
    expected = list(
        split_shards_recursively(
            [(f"{h % 2**64:064b}", n or 0) for h, n in hashed_rows], 1500
        )
    )
    directory = build_shard_directory(docs, 1500)
    assert sorted(collect_rows(directory)) == sorted(expected)
    assert sorted(shard[3] for shard in expected if shard[5]) == [1, 3]

    sharded_df = sharding.assign_shards(
        docs.withColumn("shard_id", lit("old")), HASH_BY, directory
    )
    written_rows = collect_rows(
        sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    )
    assert Counter(row[:-1] for row in written_rows) == Counter(collect_rows(docs))
    assert Counter(row[-1] for row in written_rows) == {
        shard[0]: shard[3] for shard in expected
    }
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == len(expected)
    assert not any(
        keyword in get_physical_plan(sharded_df) for keyword in ("Python", "Arrow")
    )


def test_bucket_at_size_limit_is_not_split(spark):
    docs = create_documents_df(spark, [(1, "é"), (2, "abc")])
    assert collect_rows(build_shard_directory(docs, 5)) == [(1, 0, "", 2, 5, False)]
    assert build_shard_directory(docs, 4).count() == 2


def test_shards_respect_size_limit_on_generated_documents(spark, large_data):
    assignments = jobs.document_shards(spark, large_data).toPandas()
    assert assignments.doc_id.is_unique
    assert len(assignments) == jobs.read_table(spark, large_data, "documents").count()
    assert (
        assignments.groupby("shard_id").n_bytes.transform("sum")
        == assignments.shard_bytes
    ).all()
    assert assignments.shard_bytes.max() <= jobs.SHARD_BYTES < assignments.n_bytes.sum()
