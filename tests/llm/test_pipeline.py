import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from runsift.llm.corpus import read_table
from tests.llm.support import read_parquet_rows, with_conflicting_columns
from tests.llm.test_decontamination import compute_expected_contamination
from tests.llm.test_jaccard_join import brute_force_jaccard_components


def test_each_stage_processes_previous_stage_output(spark, sample_dir, tmp_path):
    source_df = read_table(spark, sample_dir, "documents")
    edge_cases_df = source_df.filter("doc_id < 6").selectExpr(
        "if(doc_id = 0, NULL, -doc_id)",
        "if(doc_id = 1, NULL, text)",
        "NULL",
        "NULL",
        "NULL",
    )
    docs = with_conflicting_columns(
        source_df.union(edge_cases_df).union(
            source_df.filter("doc_id BETWEEN 10 AND 20")
        )
    )
    columns, outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sample_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns[: len(columns)] == columns
        assert len(docs.columns) == len(columns) or name == "sharding"
        outputs[name] = [(row.doc_id, row.text) for row in docs.collect()]

    accepted = {
        doc_id: text
        for doc_id, text in outputs["quality_classifier"]
        if doc_id is not None
    }
    labels = read_parquet_rows(sample_dir, "labels")
    correct = [
        (row["doc_id"] in accepted) == (row["quality"] > row["toxic"]) for row in labels
    ]
    assert sum(correct) > 0.97 * len(correct)
    canonical_ids = {
        root for _, root in brute_force_jaccard_components(accepted).values()
    }
    assert sorted(doc_id for doc_id, _ in outputs["near_duplicates"]) == sorted(
        canonical_ids
    )
    benchmark_items = [
        (row["item_id"], row["text"])
        for row in read_parquet_rows(sample_dir, "benchmark")
    ]
    report = compute_expected_contamination(outputs["near_duplicates"], benchmark_items)
    clean_ids = {doc_id for doc_id, (*_, flagged) in report.items() if not flagged}
    assert (
        {doc_id for doc_id, _ in outputs["decontamination"]}
        == clean_ids
        != canonical_ids
    )
    assert set(outputs["source_mixing"]) < set(outputs["decontamination"])
    assert 0.4 < len(outputs["source_mixing"]) / len(clean_ids) < 0.62
    assert sorted(outputs["sharding"]) == sorted(outputs["source_mixing"])


def test_empty_tables_produce_no_shards(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist([], schema), tmp_path / f"{name}.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert "shard" in result.columns and result.collect() == []
