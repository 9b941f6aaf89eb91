import random

from runsift.llm.queries import document_shards
from runsift.llm.sharding import assign_shards, write_shards
from tests.llm.support import documents, uses_python_udf


def split(rows, max_bytes, prefix=""):
    """Compute expected shards for (hash bits, byte count) rows by recursive extendible hashing."""
    size = sum(n for _, n in rows)
    if size <= max_bytes or len({bits for bits, _ in rows}) == 1:
        return {
            bits: (f"s{prefix}", len(prefix), size, size > max_bytes)
            for bits, _ in rows
        }
    zeros, ones = ([row for row in rows if row[0][len(prefix)] == bit] for bit in "01")
    return split(zeros, max_bytes, prefix + "0") | split(ones, max_bytes, prefix + "1")


def test_splits_only_oversized_buckets(spark):
    rng = random.Random(0)
    texts = [(n, "é" * rng.randrange(100)) for n in range(1500)]
    texts += [(2000, "x" * 100_000), (2001, None), (None, "a"), (None, "b")] + [
        (7, "copy")
    ] * 500
    docs = documents(spark, texts).withColumnRenamed("id", "shard")
    sharded_df = assign_shards(docs, 400)
    rows = sharded_df.selectExpr(
        "*", "lpad(bin(xxhash64(doc_id)), 64, '0') AS bits"
    ).collect()
    assert len(rows) == len(texts) and not uses_python_udf(sharded_df)
    assert {row.slot for row in rows} == {"extra"}
    expected = split([(row.bits, len((row.text or "").encode())) for row in rows], 400)
    actual = {
        r.bits: (r.shard, r.shard_depth, r.shard_bytes, r.shard_oversized) for r in rows
    }
    assert actual == expected
    assert {row.doc_id for row in rows if row.shard_oversized} == {7, 2000}
    assert max(row.shard_depth for row in rows) > 8


def test_writes_one_file_per_shard(spark, tmp_path):
    sharded_df = assign_shards(
        documents(spark, [(n, "x" * 10) for n in range(40)]), 120
    )
    write_shards(sharded_df, f"{tmp_path}/shards")
    partition_dirs = [path.parent.name for path in tmp_path.glob("shards/*/*.parquet")]
    assert sorted(partition_dirs) == sorted(
        {f"shard={row.shard}" for row in sharded_df.collect()}
    )
    assert spark.read.parquet(f"{tmp_path}/shards").count() == 40


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, [])).collect() == []


def test_corpus_within_size_limit_produces_one_shard(spark, sample_dir):
    rows = document_shards(spark, sample_dir).collect()
    assert {(row.shard, row.shard_bytes) for row in rows} == {
        ("s", sum(r.n_bytes for r in rows))
    }
