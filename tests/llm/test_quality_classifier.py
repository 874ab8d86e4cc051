import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cellmeter.llm import plans
from cellmeter.llm.quality_classifier import (
    TrainingConfig,
    dual_coordinate_descent,
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from tests.llm.support import (
    make_documents,
    check_and_drop_extra_columns,
    make_df,
    random_words,
)
from tests.support import assert_rows_equal

LABEL = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})


def make_labelled_text(label, seed, num_words=40):
    """Generate clean text for a positive label, or deliberately noisy text for a negative one."""
    return (" " if label else "!! ").join(random_words(num_words, seed, vocabulary=200))


def test_classifies_holdout_documents_without_label_leakage(spark, sample_dir):
    docs, labels = (
        plans.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    report = plans.compute_quality_scores(spark, sample_dir)
    holdout = report.where("held_out").join(labels, "doc_id").toPandas()
    assert report.count() == docs.count() and 50 < len(holdout) < labels.count() / 3
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() >= 0.8

    flipped_label = F.when(
        F.col("doc_id").isin(holdout.doc_id.tolist()), 1 - F.col("quality")
    )
    model = plans.train_quality_model(
        docs, labels.withColumn("quality", F.coalesce(flipped_label, "quality"))
    )
    assert_rows_equal(
        score_quality(docs, model), report.select("doc_id", "score").collect()
    )


def test_scores_edge_case_rows_and_drops_low_quality_documents(spark):
    rows = [
        (doc_id, make_labelled_text(doc_id % 2, doc_id), "s") for doc_id in range(200)
    ]
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(100)),
        (None, 1),
        (5, None),
        (6, 7),
        (999, 0),
    ]
    labels += [(7, 0), (9, 1), (9, 0)]
    model = fit_quality_model(
        make_documents(spark, rows + rows[:9]), make_df(spark, LABEL, labels)
    )

    clean_rows = [
        *rows[101::2],
        rows[101],
        (None, make_labelled_text(1, 0, 300_000), None),
    ]
    filtered_docs = filter_by_quality(
        make_documents(spark, clean_rows + rows[100::2]), model, 0.5
    )
    assert_rows_equal(check_and_drop_extra_columns(filtered_docs), clean_rows)
    blank_rows = score_quality(
        make_documents(spark, [(1, None), (2, ""), (3, " ")]), model
    ).collect()
    assert (
        len(blank_rows) == 3
        and len({row.score for row in blank_rows}) == 1
        and 0 < blank_rows[0].score < 1
    )
    assert score_quality(make_documents(spark, []), model).collect() == []


def test_detects_repetition_of_out_of_vocabulary_words(spark):
    def make_text(label, seed):
        return " ".join(
            f"{word} " * (1 if label else 8) for word in random_words(20, seed, 10**9)
        )

    docs = make_documents(
        spark, [(doc_id, make_text(doc_id % 2, doc_id)) for doc_id in range(60)]
    )
    model = fit_quality_model(
        docs, make_df(spark, LABEL, [(n, n % 2) for n in range(40)])
    )
    assert_rows_equal(
        filter_by_quality(docs, model, 0.5).select("doc_id"),
        [(n,) for n in range(1, 60, 2)],
    )


@pytest.mark.parametrize(
    ("count", "training", "examples"),
    [
        (0, TrainingConfig(), 0),
        (50, TrainingConfig(max_rows=8), 8),
        (50, TrainingConfig(max_bytes=13), 3),
    ],
)
def test_training_sample_is_bounded_and_single_class_uses_prior(
    spark, count, training, examples
):
    docs = make_documents(spark, [(doc_id, "text") for doc_id in range(count)] * 2)
    labels = make_df(spark, LABEL, [(doc_id, 1) for doc_id in range(count)])
    assert np.exp(fit_quality_model(docs, labels, training).bias) == pytest.approx(
        examples + 1
    )


@pytest.mark.parametrize(("cost", "weight"), [(10, 0.5), (0.05, 0.2)])
def test_solver_converges_to_known_optimum(cost, weight):
    feature_indices = [np.array([3])] * 2
    feature_values = [np.array([value], np.float32) for value in (2, -2)]
    weights, bias = dual_coordinate_descent(
        feature_indices, feature_values, np.array([1.0, -1.0]), cost
    )
    assert (weights[3], bias) == pytest.approx((weight, 0), abs=0.02)
