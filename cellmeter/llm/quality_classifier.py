"""Text quality classifier using a support vector machine with naive Bayes features (NBSVM).

Based on Wang and Manning, "Baselines and bigrams" (2012). Each text is represented as a set of
hashed unigrams and bigrams, scaled by their log-count ratios between the two classes and
L2-normalized. A linear hinge-loss model is fitted by dual coordinate descent (Hsieh et al., 2008).
Tokenization preserves case, punctuation and line breaks because they help separate prose from junk.

Two additional n-gram types generalize to out-of-vocabulary words: token *shapes*, such as ``Aaaa``
or ``!!!``, and *repetition patterns*, which capture tokens repeated in close succession.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellmeter.llm.arrays import (
    to_list_array,
    splitmix64,
    hash_ngrams,
    slice_by_bytes,
    concat_ranges,
    find_run_starts,
    hash_tokens,
    to_utf8_buffers,
)
from cellmeter.llm.frames import (
    deduplicate_by_key,
    row_key,
    materialize_to_storage,
    sanitized_text,
)

_FEATURE_BITS = 20
_NUM_FEATURES = 2**_FEATURE_BITS
_NUM_FOLDS = 3
_MAX_EPOCHS = 30
_TOLERANCE = 0.05


def _byte_shape(byte: int) -> str:
    character = chr(byte) if byte < 0x80 else "a"
    if character.isspace():
        return "\n" if character == "\n" else " "
    if character.isalpha():
        return "A" if character.isupper() else "a"
    return "0" if character.isdigit() else "!"


# Words, line breaks and runs of symbols form tokens. Spaces are only delimiters.
_CLASS_OF_SHAPE = {" ": 0, "a": 1, "A": 1, "0": 1, "\n": 2, "!": 3}
_BYTE_SHAPES = np.array([ord(_byte_shape(byte)) for byte in range(256)], np.uint8)
_BYTE_CLASSES = np.array(
    [_CLASS_OF_SHAPE[chr(shape)] for shape in _BYTE_SHAPES], np.uint8
)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    Labeled rows are sampled in hash order, up to ``max_rows`` rows and ``max_bytes`` of text, so
    the model can be fitted in a single task. ``cost`` weights the hinge loss relative to the L2
    penalty, and ``smoothing`` is added to each feature's count in each class.
    """

    max_rows: int = 20_000
    max_bytes: int = 64 * 2**20
    cost: float = 1.0
    smoothing: float = 1.0


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratios and weights per hashed feature. The margin is the log odds of label 1."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, features: pa.ListArray) -> np.ndarray:
        feature_ids = features.flatten().to_numpy()
        num_rows = len(features)
        row_ids = np.repeat(np.arange(num_rows), features.value_lengths())
        values = self.ratios[feature_ids]
        norms = np.sqrt(np.bincount(row_ids, values * values, num_rows))
        dot_products = np.bincount(
            row_ids, values * self.weights[feature_ids], num_rows
        )
        return dot_products / np.where(norms > 0, norms, 1) + self.bias


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit a classifier on ``docs`` joined by ``doc_id`` to the ``label`` (0 or 1) in ``labels``.

    Other label values, null IDs and IDs without a document are ignored. Conflicting labels are
    resolved by majority vote, with ties dropped, and duplicate document rows count once. If either
    class has fewer than three examples, the model predicts the smoothed positive rate for every
    text, which is 0.5 when there are no labels.
    """
    sample_df = (
        _sample_training_examples(docs, labels, training)
        .repartition(1)
        .sortWithinPartitions("place")
    )
    model_df = sample_df.mapInArrow(
        partial(_fit_from_batches, training),
        "ratios binary, weights binary, bias double",
    )
    for ratios, weights, bias in model_df.collect():
        return QualityModel(
            *(np.frombuffer(buf, np.float32) for buf in (ratios, weights)), bias
        )
    return _fit_constant_model(0, 0)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` (the probability of label 1) for each row, without a shuffle.

    The score depends only on the row's full text. Null and empty texts are scored by the bias alone.
    """
    return docs.select(
        "doc_id", _build_score_column(docs.sparkSession, model).alias("score")
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows whose score is at least ``threshold``, unchanged."""
    return docs.filter(_build_score_column(docs.sparkSession, model) >= threshold)


def _build_score_column(spark: SparkSession, model: QualityModel) -> Column:
    # The broadcast is 8 MB regardless of corpus size: two floats per hashed feature.
    broadcast_params = spark.sparkContext.broadcast(
        (model.ratios, model.weights, model.bias)
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        local_model = QualityModel(*broadcast_params.value)
        margins = [
            local_model.margins(_extract_features(texts[chunk]))
            for chunk in slice_by_bytes(texts)
        ]
        return pa.array(_sigmoid(np.concatenate(margins)))

    return F.arrow_udf(score_batch, "double")(sanitized_text())


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> DataFrame:
    valid_labels = labels.filter(F.col("label").isin(0, 1))
    votes = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("share"))
    majority_labels = votes.filter(F.col("share") != 0.5).select(
        "doc_id", F.round("share").alias("label")
    )
    doc_sizes = docs.select(
        "doc_id", row_key().alias("key"), F.octet_length(sanitized_text()).alias("size")
    )
    sampled_keys = (
        doc_sizes.distinct()
        .join(majority_labels, "doc_id")
        .filter(F.col("size") <= training.max_bytes)
        .withColumn("place", F.xxhash64("key"))
        .orderBy("place")
        .limit(training.max_rows)
        .withColumn("so_far", F.sum("size").over(Window.orderBy("place")))
        .filter(F.col("so_far") <= training.max_bytes)
        .select("key", "place", "label")
    )

    def featurize_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_extract_features(texts[chunk]) for chunk in slice_by_bytes(texts)]
        )

    texts = docs.select(row_key().alias("key"), sanitized_text().alias("text"))
    examples = deduplicate_by_key(
        texts.join(F.broadcast(materialize_to_storage(sampled_keys)), "key")
    )
    return examples.select(
        "place",
        "label",
        F.arrow_udf(featurize_batch, "array<int>")("text").alias("features"),
    )


def _extract_features(texts: pa.Array) -> pa.ListArray:
    """Return the distinct hashed n-grams of each text's tokens, shapes and repetition patterns."""
    data, offsets = to_utf8_buffers(texts)
    tokens, counts = hash_tokens(data, offsets, _BYTE_CLASSES)
    shapes, _ = hash_tokens(_BYTE_SHAPES.take(data), offsets, _BYTE_CLASSES)
    row_prefixes = np.arange(len(texts), dtype=np.uint64) << _FEATURE_BITS
    repeats = _hash_repetition_patterns(tokens, counts)
    ngram_specs = [
        (tokens, 1),
        (tokens, 2),
        (~shapes, 1),
        (~shapes, 2),
        (repeats, 3),
        (repeats, 6),
    ]
    ngrams = (hash_ngrams(sequence, counts, width) for sequence, width in ngram_specs)
    packed_keys = np.concatenate(
        [
            np.repeat(row_prefixes, n) | (hashes >> (64 - _FEATURE_BITS))
            for hashes, n in ngrams
        ]
    )
    packed_keys.sort()
    packed_keys = packed_keys[find_run_starts(packed_keys)]
    lengths = np.diff(
        np.searchsorted(packed_keys, row_prefixes), append=len(packed_keys)
    )
    return to_list_array((packed_keys & (_NUM_FEATURES - 1)).astype(np.int32), lengths)


def _hash_repetition_patterns(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return a hash per token encoding which of the previous two tokens in its text it matches."""
    positions = concat_ranges(np.zeros_like(counts), counts)
    pattern = np.ones(len(tokens), np.uint64)
    for lag in (1, 2):
        pattern[(tokens == np.roll(tokens, lag)) & (positions >= lag)] += lag
    return splitmix64(pattern)


def _fit_from_batches(
    training: TrainingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    sample = pa.concat_batches([first_batch, *batches])
    model = _fit_calibrated(
        sample["features"], 2.0 * sample["label"].to_numpy() - 1, training
    )
    values = [[model.ratios.tobytes()], [model.weights.tobytes()], [model.bias]]
    yield pa.record_batch(values, ["ratios", "weights", "bias"])


def _fit_calibrated(
    features: pa.ListArray, signed_labels: np.ndarray, training: TrainingConfig
) -> QualityModel:
    """Fit an SVM and calibrate its probabilities with Platt scaling on out-of-fold margins."""
    positives = np.sum(signed_labels > 0)
    negatives = np.sum(signed_labels < 0)
    if min(positives, negatives) < _NUM_FOLDS:
        return _fit_constant_model(positives, negatives)
    folds = np.argsort(np.argsort(signed_labels, kind="stable")) % _NUM_FOLDS
    margins = np.empty(len(signed_labels))
    for fold in range(_NUM_FOLDS):
        train_mask = folds != fold
        model = _fit_svm(
            features.filter(train_mask), signed_labels[train_mask], training
        )
        margins[~train_mask] = model.margins(features.filter(~train_mask))
    slope, intercept = _fit_sigmoid(margins, signed_labels)
    model = _fit_svm(features, signed_labels, training)
    return QualityModel(
        model.ratios, model.weights * slope, model.bias * slope + intercept
    )


def _fit_constant_model(positives: int, negatives: int) -> QualityModel:
    zeros = np.zeros(_NUM_FEATURES, np.float32)
    return QualityModel(zeros, zeros, float(np.log((positives + 1) / (negatives + 1))))


def _fit_svm(
    features: pa.ListArray, signed_labels: np.ndarray, training: TrainingConfig
) -> QualityModel:
    rows = np.split(
        features.flatten().to_numpy(), np.cumsum(features.value_lengths())[:-1]
    )
    ratios = _compute_log_count_ratios(rows, signed_labels, training.smoothing)
    vectors = [ratios[feature_ids] for feature_ids in rows]
    for vector in vectors:
        vector /= np.linalg.norm(vector) or 1
    return QualityModel(
        ratios, *dual_coordinate_descent(rows, vectors, signed_labels, training.cost)
    )


def _compute_log_count_ratios(
    rows: list[np.ndarray], signed_labels: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return each feature's log-count ratio of class 1 to class 0, or 0 if seen at most once."""
    counts = np.zeros((2, _NUM_FEATURES), np.float32)
    for feature_ids, label in zip(rows, signed_labels):
        counts[int(label > 0)][feature_ids] += 1
    has_support = counts.sum(axis=0) > 1
    negative, positive = counts[:, has_support].astype(np.float64) + smoothing
    ratios = np.zeros(_NUM_FEATURES, np.float32)
    ratios[has_support] = np.log(positive / positive.sum()) - np.log(
        negative / negative.sum()
    )
    return ratios


def dual_coordinate_descent(
    rows: list[np.ndarray],
    vectors: list[np.ndarray],
    signed_labels: np.ndarray,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to minimize half their squared norm plus ``cost`` times total hinge loss.

    Example ``i`` has values ``vectors[i]`` at feature indices ``rows[i]``. Each step optimizes one
    dual variable within ``[0, cost]``, until convergence or the epoch limit.
    """
    weights = np.zeros(_NUM_FEATURES, np.float32)
    bias = 0.0
    duals = [0.0] * len(rows)
    labels = signed_labels.tolist()
    hessian_diag = [float(vector @ vector) + 1 for vector in vectors]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(rows)).tolist():
            gradient = (
                labels[i] * (float(weights.take(rows[i]) @ vectors[i]) + bias) - 1
            )
            dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
            if dual != duals[i]:
                step = (dual - duals[i]) * labels[i]
                weights[rows[i]] += step * vectors[i]
                duals[i], bias, max_gradient = (
                    dual,
                    bias + step,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient < _TOLERANCE:
            break
    return weights, bias


def _fit_sigmoid(margins: np.ndarray, signed_labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept mapping margins to log odds by Newton's method (Platt, 1999)."""
    positives = np.sum(signed_labels > 0)
    negatives = np.sum(signed_labels < 0)
    targets = np.where(
        signed_labels > 0, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(50):
        predicted = _sigmoid(inputs @ coefs)
        hessian = inputs.T * (predicted * (1 - predicted)) @ inputs + 1e-6 * np.eye(2)
        # Halve the step to avoid overshooting when the classes are nearly separable.
        coefs -= np.linalg.solve(hessian, inputs.T @ (predicted - targets)) / 2
    if coefs[0] < 0:
        return 0.0, float(np.log(targets.mean() / (1 - targets.mean())))
    return float(coefs[0]), float(coefs[1])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
