import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from cellmeter.llm import plans
from cellmeter.llm.token_store import TokenStore


def test_each_stage_consumes_previous_stage_output(
    spark, sample_dir, tokenizer, tmp_path, monkeypatch
):
    docs, labels, benchmark = (
        plans.read_table(spark, sample_dir, name)
        for name in ("documents", "labels", "benchmark")
    )
    high_quality_docs = (
        docs.join(labels, "doc_id")
        .filter("quality = 1 AND n_chars > 3000")
        .orderBy("doc_id")
    )
    first_text, second_text = (
        " ".join(row.text.split(" ")[::-1]) for row in high_quality_docs.take(2)
    )
    # Synthetic cases: clean text, its duplicates, low-quality text, a benchmark leak and a null.
    synthetic_texts = {
        -1: first_text,
        -2: f"{first_text} and so",
        -3: first_text,
        -4: "$$$ ".join(first_text.split()),
        -5: f"{second_text} {benchmark.first().text}",
        -6: None,
    }
    synthetic_docs = spark.createDataFrame(
        [*synthetic_texts.items(), (-3, first_text), (None, "")],
        "doc_id long, text string",
    )
    docs = docs.unionByName(synthetic_docs, allowMissingColumns=True).withColumn(
        "key", F.lit("mine")
    )
    for name, df in {
        "documents": docs,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, *args):
            stage_inputs.append(docs.toArrow())
            return stage(spark, docs, *args)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    written_docs = corpus_pipeline.run(
        spark, str(tmp_path), f"{tmp_path}/store"
    ).collect()

    assert all(table.schema.names == docs.columns for table in stage_inputs)
    ids_by_stage = [table["doc_id"].to_pylist() for table in stage_inputs]
    synthetic_ids = [
        sorted(doc_id for doc_id in doc_ids if doc_id in range(-5, 0))
        for doc_ids in ids_by_stage[1:]
    ]
    assert synthetic_ids == [[-5, -3, -3, -2, -1], [-5, -3], [-3], [-3, -3, -3]]
    assert len(ids_by_stage[3]) > 0.7 * len(ids_by_stage[0]) and set(
        ids_by_stage[4]
    ) < set(ids_by_stage[3])

    store = TokenStore(f"{tmp_path}/store")
    decoded = [
        tokenizer.decode(store.get(row.doc_id, row["copy"])[:-1])
        for row in written_docs
    ]
    assert sorted(decoded) == sorted(stage_inputs[4]["text"].to_pylist())


def test_empty_input_produces_empty_store(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
