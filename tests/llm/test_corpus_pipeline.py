"""The whole corpus pipeline over a small data folder, held against its stages' promises."""

from collections import Counter

import corpus_pipeline
from oracle import data_dir
from tillcast.llm import simhash


def test_pipeline_packs_one_document_of_each_group(spark):
    tables = data_dir("sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    pieces = corpus_pipeline.run(spark, tables).select("doc_id", "piece", "start", "length", "sequence_id", "offset").collect()
    packed = {r["doc_id"] for r in pieces}
    groups = Counter(r["component_id"] for r in simhash.near_duplicates(docs).collect() if r["doc_id"] in packed)
    marks = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    good = [marks[key] for key in packed if marks.get(key) is not None]
    assert packed <= {r["doc_id"] for r in docs.select("doc_id").collect()} and max(groups.values()) == 1
    assert sum(good) >= 0.9 * len(good) > 0
    ends = {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 2048


def test_stages_keep_rows_with_nulls_and_repeated_keys(spark):
    rows = [(1, "one text of its own", "a"), (1, "one text of its own", "a"), (None, None, None), (2, "", "b"), (3, "another text", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(map(str, (r["doc_id"] for r in kept.collect()))) == ["1", "2", "3", "None"]
    mixed = corpus_pipeline.mix_sources(spark, kept, "")
    assert mixed.columns == docs.columns and {r["doc_id"] for r in mixed.collect()} <= {1, 2, 3, None}
    packed = corpus_pipeline.pack_sequences(spark, kept, "").collect()
    assert {r["doc_id"] for r in packed} == {1, 2, 3, None}
    assert corpus_pipeline.pack_sequences(spark, kept.filter("false"), "").collect() == []
