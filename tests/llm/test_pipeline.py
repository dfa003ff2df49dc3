"""The pipeline on made-up documents and on a small table."""

import os

import corpus_pipeline
from amity.llm import queries
from amity.session import checkpoint_folder


def test_decisions_take_effect(spark, tmp_path):
    line = "the river runs past the old mill and the boats wait for rain number {0} of {0}"
    docs = [(i, line.format(i) + (" vile words" if i % 4 == 0 else ""), "en", "s", 1) for i in range(200)]
    long = " ".join(f"w{i}" for i in range(60))
    passage = "one two three four five six seven eight nine ten eleven"
    odd = [
        (501, long, "en", "s", 1), (500, long + " end", "en", "s", 1), (502, f"x {passage} y", "en", "s", 1),
        (503, "mail a@b.cd today", None, None, None), (504, None, None, None, None), (505, "", "en", "s", 0),
        (503, "mail a@b.cd today", None, None, None),
    ]
    put = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    put(docs + odd, "doc_id long, text string, lang string, source string, n_chars long", "documents")
    put([(i, 1, int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int", "labels")
    put([(1, passage)], "item_id long, text string", "benchmark")
    table = spark.read.parquet(f"{tmp_path}/documents.parquet")
    now, left = table, []
    for _, stage in corpus_pipeline.STAGES[:4]:
        now = stage(spark, now, str(tmp_path))
        assert now.columns == table.columns
        left.append({r.doc_id: r.text for r in now.collect()})
    assert all((i in left[0]) == bool(i % 4) for i in range(200))
    assert 500 in left[1] and 501 not in left[1] and 502 in left[1]
    assert 502 not in left[2] and 500 in left[2]
    assert left[3][503] == "mail [EMAIL] today" and left[3][504] is None
    tables = lambda: {p for p in os.listdir(checkpoint_folder(spark).removeprefix("file:")) if p.startswith("amity-")}
    before = tables()
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(tables() - before) == 1
    assert sorted(r.doc_id for r in rows) == sorted(left[3]) and all(r.lossless for r in rows)


def test_encoding_runs_one_python_process_per_task(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    coded = corpus_pipeline.encode(spark, docs, "")
    assert coded._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert all(r.lossless for r in coded.collect()) and coded.count() == 2


def test_queries_return_every_document(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").count()
    for query in (
        queries.near_duplicate_documents, queries.personal_data, queries.benchmark_contamination,
        queries.document_shards, queries.encoded_documents,
    ):
        assert query(spark, folder).count() == docs
