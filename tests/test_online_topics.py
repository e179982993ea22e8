import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import LDA, LocalLDAModel

from plaudit.execution import settings, create_small_dataframe
from plaudit.functions.splits import SEED
from plaudit.models import layout, online_topics, topic_inference
from plaudit.models.features import TOPIC_ITERATIONS, TopicFeatures
from plaudit.models.layout import stable_layout
from plaudit.models.vocabulary import Vocabulary

THEMES, TERMS = 6, 60


def generate_term_counts(documents: int) -> np.ndarray:
    """Generate synthetic term counts for documents with 0 to 79 terms and a few topics each."""
    rng = np.random.default_rng(1)
    topic_term_probs = rng.dirichlet(np.full(TERMS, 0.2), THEMES)
    mixtures = rng.dirichlet(np.full(THEMES, 0.3), documents)
    return rng.multinomial(np.arange(documents) % 80, mixtures @ topic_term_probs)


def to_sparse_batch(weights: np.ndarray) -> pa.RecordBatch:
    indices = pa.array([np.flatnonzero(row) for row in weights], pa.list_(pa.int32()))
    values = pa.array(
        [row[row > 0].tolist() for row in weights], pa.list_(pa.float64())
    )
    return pa.record_batch({"indices": indices, "values": values})


def collect_mixtures(df) -> np.ndarray:
    return np.array(
        [row.mixture.toArray() for row in df.orderBy("review_id").collect()]
    )


@pytest.fixture(scope="module")
def documents(spark):
    terms = np.array([f"term{i}" for i in range(TERMS)])
    rows = [
        (f"r{i}", terms.repeat(row).tolist())
        for i, row in enumerate(generate_term_counts(400))
    ]
    return create_small_dataframe(spark, rows, "review_id string, terms array<string>")


@pytest.fixture(scope="module")
def one_by_one(documents) -> tuple[TopicFeatures, np.ndarray]:
    """Return the reference topic model and mixtures from Spark's built-in LDA."""
    vocabulary = Vocabulary.fit(documents)
    lda = LDA(k=THEMES, maxIter=TOPIC_ITERATIONS, subsamplingRate=1.0, seed=SEED)
    lda.setParams(featuresCol="term_weights", topicDistributionCol="mixture")
    with stable_layout(
        vocabulary.with_weights(documents), documents.count()
    ) as corpus_df:
        model = lda.fit(corpus_df)
        return TopicFeatures(vocabulary, model), collect_mixtures(
            model.transform(corpus_df)
        )


def test_batched_topics_and_mixtures_match_spark_lda(
    documents, one_by_one, monkeypatch
):
    def fail_if_called(*_):
        raise AssertionError("Documents were inferred one at a time")

    monkeypatch.setattr(LDA, "fit", fail_if_called)
    monkeypatch.setattr(LocalLDAModel, "transform", fail_if_called)
    expected, expected_mixtures = one_by_one
    actual = TopicFeatures.fit(documents, topics=THEMES)
    np.testing.assert_allclose(
        actual.term_probabilities(), expected.term_probabilities(), rtol=1e-7
    )
    np.testing.assert_allclose(
        collect_mixtures(actual.mix(documents)), expected_mixtures, rtol=1e-7
    )


def test_extrapolated_updates_approximate_spark_lda_topics(
    documents, one_by_one, monkeypatch
):
    monkeypatch.setattr(online_topics, "PLAIN_DOCUMENTS", 0)
    actual = TopicFeatures.fit(documents, topics=THEMES).term_probabilities()
    total_variation = (
        np.abs(actual - one_by_one[0].term_probabilities()).sum(axis=1) / 2
    )
    assert 1e-9 < total_variation.max() < 0.02


def test_mixtures_are_bitwise_identical_regardless_of_batching():
    weights = generate_term_counts(700) * 1.7
    rng = np.random.default_rng(2)
    model = rng.gamma(2, 10, (30, TERMS)), np.full(30, 1 / 30), rng.gamma(100, 0.01, 30)

    def infer_mixtures(row_slice: slice) -> list:
        vectors = to_sparse_batch(weights).to_struct_array()[row_slice]
        return topic_inference.infer_topic_distributions(vectors, *model).to_pylist()

    all_mixtures = infer_mixtures(slice(None))
    for row_slice in (
        slice(None, None, -3),
        slice(0, 1),
        slice(37, 38),
        slice(100, 211),
    ):
        assert infer_mixtures(row_slice) == all_mixtures[row_slice]


@pytest.mark.parametrize(
    ("topics", "scale"), [(30, 1.0), (60, 1e-4), (30, 1e3), (200, 1.0)]
)
def test_extrapolated_inference_converges_to_fixed_point_of_standard_update(
    topics, scale
):
    weights = generate_term_counts(40) * scale
    topic_params = np.random.default_rng(3).gamma(1, 10, (topics, TERMS)) + 1 / topics
    exp_elog_beta = np.exp(topic_inference.dirichlet_expectation(topic_params))
    gamma = topic_inference._infer_dirichlet_params(
        to_sparse_batch(weights),
        exp_elog_beta,
        1 / topics,
        np.ones(topics),
        topic_inference._EXTRAPOLATED_PRECISION,
    )
    exp_elog_theta = np.exp(topic_inference.dirichlet_expectation(gamma))
    next_gamma = 1 / topics + exp_elog_theta * (
        (weights / (exp_elog_theta @ exp_elog_beta)) @ exp_elog_beta.T
    )
    assert gamma.sum(axis=1) == pytest.approx(1 + weights.sum(axis=1), rel=1e-5)
    assert np.abs(next_gamma - gamma).mean() < 1e-3


def test_pruning_inactive_topics_reduces_work_without_changing_mixtures(monkeypatch):
    batch = to_sparse_batch(generate_term_counts(400) * 0.7)
    rng = np.random.default_rng(4)
    model = rng.gamma(2, 10, (30, TERMS)), np.full(30, 1 / 30), rng.gamma(100, 0.01, 30)
    input_sizes = []
    original_exp_digamma = topic_inference._exp_digamma

    def spy_exp_digamma(x, precision):
        input_sizes.append(x.size)
        return original_exp_digamma(x, precision)

    def infer_and_count_evaluations() -> tuple[np.ndarray, int]:
        input_sizes.clear()
        mixtures = topic_inference.infer_topic_distributions(
            batch.to_struct_array(), *model
        )
        return mixtures.flatten().to_numpy(), sum(input_sizes)

    monkeypatch.setattr(topic_inference, "_exp_digamma", spy_exp_digamma)
    actual, pruned_evaluations = infer_and_count_evaluations()
    monkeypatch.setattr(topic_inference, "_FEW_TOPICS", 0)
    expected, full_evaluations = infer_and_count_evaluations()
    np.testing.assert_allclose(actual, expected, rtol=1e-8)
    assert pruned_evaluations < 0.7 * full_evaluations


def test_float32_exp_digamma_is_accurate_within_rounding_error():
    x = np.geomspace(1 / 60, 3000, 5000, dtype=np.float32)
    actual = topic_inference._exp_digamma(x, topic_inference._EXTRAPOLATED_PRECISION)
    expected = topic_inference._digamma(
        x.astype(float), topic_inference._FULL_PRECISION
    )
    assert actual.dtype == np.float32
    np.testing.assert_allclose(
        np.log(actual.astype(float)), expected, rtol=1e-7, atol=1e-6
    )


def test_fit_uses_one_task_per_core_and_is_independent_of_batch_size(
    spark, documents, monkeypatch
):
    task_counts = []
    original_add_up = online_topics.add_up

    def spy_add_up(sampled_df, task, size):
        task_counts.append(sampled_df.rdd.getNumPartitions())
        return original_add_up(sampled_df, task, size)

    monkeypatch.setattr(online_topics, "add_up", spy_add_up)
    monkeypatch.setattr(online_topics, "PLAIN_DOCUMENTS", 0)
    monkeypatch.setattr(layout, "FIRST_STEP_ROWS", 100)
    expected = TopicFeatures.fit(documents, topics=THEMES).term_probabilities()
    assert task_counts == [spark.sparkContext.defaultParallelism] * TOPIC_ITERATIONS
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = TopicFeatures.fit(documents, topics=THEMES).term_probabilities()
    np.testing.assert_allclose(actual, expected, rtol=1e-12)


def test_empty_minibatches_are_skipped_as_in_spark_lda(spark, one_by_one):
    vocabulary = one_by_one[0].vocabulary
    rows = [("r0", ["term1", "term2", "term2"])]
    single_doc_df = create_small_dataframe(
        spark, rows, "review_id string, terms array<string>"
    )
    lda = LDA(k=THEMES, maxIter=TOPIC_ITERATIONS, subsamplingRate=1.0, seed=SEED)
    with stable_layout(vocabulary.with_weights(single_doc_df), 1) as corpus_df:
        expected = TopicFeatures(
            vocabulary, lda.setFeaturesCol("term_weights").fit(corpus_df)
        )
    actual = TopicFeatures.fit(single_doc_df, topics=THEMES, vocabulary=vocabulary)
    np.testing.assert_allclose(
        actual.term_probabilities(), expected.term_probabilities(), rtol=1e-7
    )


def test_small_batches_are_coalesced_to_bounded_size_and_preserve_rows(
    spark, documents, one_by_one, monkeypatch
):
    model, expected = one_by_one
    monkeypatch.setattr(topic_inference, "_GATHERED_DOCUMENTS", 40)
    batches = topic_inference.coalesce_batches(pa.array(range(7)) for _ in range(13))
    assert list(map(len, batches)) == [42, 42, 7]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        np.testing.assert_allclose(
            collect_mixtures(model.mix(documents)), expected, rtol=1e-7
        )
