"""Per-task computation for LDA training passes and topic distribution inference.

Implements the variational E-step of Blei, Ng and Jordan, "Latent Dirichlet Allocation" (2003),
vectorized over blocks of documents. Each document is a sparse vector of term weights, stored as
``indices`` and ``values``. ``masses`` holds the topic-term Dirichlet parameters and ``gamma`` the
document-topic Dirichlet parameters.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SUMS_SCHEMA = "cell int, value double"

# Spark-generated document IDs store the partition ID above these low bits.
_POSITION_BITS = 33
_RUN_BITS = 15
_GATHERED_DOCUMENTS = 60_000
_COALESCED_BATCH_BYTES = 32 << 20
_BLOCK_DOCUMENTS = 256
# Sized so that a block's factors and working arrays stay in the CPU cache across iterations.
_BLOCK_BYTES = 1_500_000
_WORKING_ARRAYS = 10
_INITIAL_UPDATES = 10
_MIN_UPDATES = 4
# A topic is inactive in a document once its assigned weight drops below this threshold.
_NEGLIGIBLE_WEIGHT = 1e-11
_FLOAT32_NEGLIGIBLE_WEIGHT = 1e-7
_FEW_TOPICS = 4
_MIN_LIKELIHOOD = 1e-100
# Beyond these limits, float32 would underflow or its rounding error would exceed the tolerance.
_FLOAT32_MIN_PRIOR = 1 / 60
_FLOAT32_RESOLUTION = 1e-5
_MAX_EXTRAPOLATION_STEP = 30
# Plain updates always converge, so fall back to them after this many extrapolations.
_MAX_EXTRAPOLATIONS = 100
_DIGAMMA_SERIES = (1 / 12, -1 / 120, 1 / 252, -1 / 240, 1 / 132, -691 / 32760, 1 / 12)
# Minimax fit of exp(digamma(x + 1)) - x - 1/2 in ascending powers of 1 / (x + shift), from degree 1.
_EXCESS_SHIFT = 1.175
_EXCESS_SERIES = (0.041732549, 0.027332065, 0.016041068, -0.007134252)


class Precision(NamedTuple):
    """Convergence tolerance on the mean change in gamma, and the shift and terms of ``_digamma``.

    ``single`` allows float32 updates, and ``leaps`` enables SQUAREM extrapolation.
    """

    tolerance: float
    shift: int
    terms: int
    single: bool = False
    leaps: bool = False


_RESUMABLE_PRECISION = Precision(1e-2, 4, 2)
_EXTRAPOLATED_PRECISION = Precision(1e-3, 4, 2, single=True, leaps=True)
_FULL_PRECISION = Precision(1e-3, 6, 7)


def partial_sums(
    batches: Iterator[pa.RecordBatch], masses: np.ndarray, prior: float
) -> Iterator[pa.RecordBatch]:
    """Aggregate documents flagged by ``is_train`` into indexed partial sums for resumable training.

    The output holds the topic-term sufficient statistics of the training documents, followed by
    the held-out documents' log-likelihood bound and their total weight.
    """
    term_factors = np.exp(dirichlet_expectation(masses, _RESUMABLE_PRECISION))
    stats = np.zeros_like(masses)
    bound = held_out_weight = 0.0
    for batch in batches:
        batch_gamma = _infer_dirichlet_params(
            batch, term_factors, prior, np.ones(len(masses)), _RESUMABLE_PRECISION
        )
        for rows, weights in _dense_blocks(batch, masses.shape[1]):
            is_train = batch["is_train"][rows].to_numpy(zero_copy_only=False)
            gamma = batch_gamma[rows]
            topic_factors = np.exp(dirichlet_expectation(gamma, _RESUMABLE_PRECISION))
            likelihoods = topic_factors @ term_factors
            stats += topic_factors[is_train].T @ (
                weights[is_train] / likelihoods[is_train]
            )
            bound += (weights[~is_train] * np.log(likelihoods[~is_train])).sum()
            bound -= _dirichlet_kl_divergence(gamma[~is_train], prior)
            held_out_weight += weights[~is_train].sum()
    yield _to_indexed_batch(np.append(stats * term_factors, [bound, held_out_weight]))


def online_sums(
    batches: Iterator[pa.RecordBatch],
    models: Sequence[tuple[np.ndarray, np.ndarray]],
    starts: np.ndarray,
    extrapolate: bool,
) -> Iterator[pa.RecordBatch]:
    """Aggregate sampled documents into indexed partial sums for each model's online update.

    Each model is a ``(masses, prior)`` pair. Its sums are the topic-term sufficient statistics,
    followed by each topic's expected log proportion and the number of samples with nonzero weight.
    The total sample count comes after all models. Duplicate samples of a ``document`` are inferred
    once. ``starts`` holds the initial gamma for each partition in which document IDs were
    generated; one task may receive several of those partitions.
    """
    precision = _EXTRAPOLATED_PRECISION if extrapolate else _FULL_PRECISION
    sums = [np.zeros(masses.size + len(prior) + 1) for masses, prior in models]
    num_samples = 0
    for coalesced in coalesce_batches(
        batch.to_struct_array() for batch in _rebatch_by_partition(batches)
    ):
        batch = pa.RecordBatch.from_struct_array(coalesced)
        doc_ids, first_indices, sample_counts = np.unique(
            batch["document"], return_index=True, return_counts=True
        )
        documents = batch.take(first_indices)
        start = starts[doc_ids >> _POSITION_BITS]
        for total, (masses, prior) in zip(sums, models):
            total += _compute_sufficient_stats(
                documents,
                sample_counts,
                masses,
                prior,
                start[:, : len(prior)],
                precision,
            )
        num_samples += len(batch)
    yield _to_indexed_batch(np.concatenate([*sums, [num_samples]]))


def _compute_sufficient_stats(
    documents: pa.RecordBatch,
    sample_counts: np.ndarray,
    masses: np.ndarray,
    prior: np.ndarray,
    start: np.ndarray,
    precision: Precision,
) -> np.ndarray:
    """Compute one model's sufficient statistics, weighting documents by ``sample_counts``."""
    term_factors = np.exp(dirichlet_expectation(masses))
    documents = _truncate_vocabulary(documents, masses.shape[1])
    gamma = _infer_dirichlet_params(documents, term_factors, prior, start, precision)
    nonempty_counts = sample_counts * (_sum_document_weights(documents) > 0)
    stats = np.zeros_like(masses)
    log_proportions = np.zeros_like(prior)
    for rows, weights in _dense_blocks(documents, masses.shape[1]):
        elog_theta = dirichlet_expectation(gamma[rows])
        topic_factors = np.exp(elog_theta)
        weights /= topic_factors @ term_factors + _MIN_LIKELIHOOD
        stats += (topic_factors.T * nonempty_counts[rows]) @ weights
        log_proportions += nonempty_counts[rows] @ elog_theta
    return np.append(stats * term_factors, [*log_proportions, nonempty_counts.sum()])


def infer_topic_distributions(
    vectors: pa.StructArray, masses: np.ndarray, prior: np.ndarray, start: np.ndarray
) -> pa.ListArray:
    """Return each document's topic distribution, or zeros if its total weight is zero."""
    documents = _truncate_vocabulary(
        pa.RecordBatch.from_struct_array(vectors), masses.shape[1]
    )
    term_factors = np.exp(dirichlet_expectation(masses))
    nonempty_rows = np.flatnonzero(_sum_document_weights(documents))
    gamma = _infer_dirichlet_params(
        documents.take(nonempty_rows), term_factors, prior, start, _FULL_PRECISION
    )
    distributions = np.zeros((len(documents), len(masses)))
    distributions[nonempty_rows] = gamma / gamma.sum(axis=1, keepdims=True)
    return pa.ListArray.from_arrays(
        np.arange(len(distributions) + 1) * len(masses), distributions.ravel()
    )


def coalesce_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Merge batches into bounded chunks so slow-converging documents share their last iterations."""
    buffer, num_docs, num_bytes = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        num_docs = num_docs + len(batch)
        num_bytes = num_bytes + batch.nbytes
        if num_docs >= _GATHERED_DOCUMENTS or num_bytes >= _COALESCED_BATCH_BYTES:
            yield pa.concat_arrays(buffer)
            buffer, num_docs, num_bytes = [], 0, 0
    if buffer:
        yield pa.concat_arrays(buffer)


def dirichlet_expectation(
    alpha: np.ndarray, precision: Precision = _FULL_PRECISION
) -> np.ndarray:
    """Return E[log(theta)] for theta ~ Dirichlet(alpha), for each row of ``alpha``."""
    totals = alpha.sum(axis=-1, keepdims=True)
    return _digamma(alpha, precision) - _digamma(totals, precision)


def _to_indexed_batch(sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"cell": np.arange(len(sums), dtype=np.int32), "value": sums}
    )


def _rebatch_by_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Regroup samples into bounded per-partition batches, independent of task and batch boundaries."""

    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            group_keys = batch["document"].to_numpy() >> _RUN_BITS
            for begin, end in pairwise(
                [*np.flatnonzero(np.diff(group_keys, prepend=-1)), len(group_keys)]
            ):
                yield group_keys[begin], batch[begin:end]

    for _, group in groupby(iter_keyed_slices(), lambda item: item[0]):
        yield from pa.Table.from_batches(
            [chunk for _, chunk in group]
        ).combine_chunks().to_batches()


def _truncate_vocabulary(documents: pa.RecordBatch, vocab_size: int) -> pa.RecordBatch:
    """Restrict the documents to the first ``vocab_size`` vocabulary terms."""
    in_vocab = documents["indices"].flatten().to_numpy() < vocab_size
    if in_vocab.all():
        return documents
    bounds = np.append(0, np.cumsum(documents["indices"].value_lengths()))
    offsets = np.searchsorted(np.flatnonzero(in_vocab), bounds)
    filtered = {
        name: documents[name].flatten().filter(in_vocab)
        for name in ("indices", "values")
    }
    return pa.record_batch(
        {name: pa.ListArray.from_arrays(offsets, filtered[name]) for name in filtered}
    )


def _dense_blocks(
    documents: pa.RecordBatch, width: int
) -> Iterator[tuple[slice, np.ndarray]]:
    for offset in range(0, len(documents), _BLOCK_DOCUMENTS):
        block = documents.slice(offset, _BLOCK_DOCUMENTS)
        weights = np.zeros((len(block), width))
        rows = np.repeat(np.arange(len(block)), block["indices"].value_lengths())
        weights[rows, block["indices"].flatten()] = block["values"].flatten()
        yield slice(offset, offset + len(block)), weights


def _sum_document_weights(documents: pa.RecordBatch) -> np.ndarray:
    doc_indices = np.repeat(
        np.arange(len(documents)), documents["values"].value_lengths()
    )
    return np.bincount(
        doc_indices, documents["values"].flatten().to_numpy(), len(documents)
    )


def _infer_dirichlet_params(
    documents: pa.RecordBatch,
    term_factors: np.ndarray,
    prior: np.ndarray | float,
    start: np.ndarray,
    precision: Precision,
) -> np.ndarray:
    """Infer each document's Dirichlet parameters, using only the factors of the terms it contains.

    Documents of similar length are processed in blocks, and unconverged documents are periodically
    regrouped. Most soon have only a few active topics, after which only those are updated.
    ``start`` is the initial gamma, either shared by all documents or with one row per document.
    """
    num_topics = len(term_factors)
    # Rescaling is safe because only the ratios between a term's factors matter.
    factors_f64 = term_factors / (term_factors.max(axis=0) + _MIN_LIKELIHOOD)
    factors_f32 = factors_f64.astype(np.float32)
    priors = np.full(num_topics, prior)

    lengths = documents["indices"].value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    # Append a zero-weight sentinel entry to pad the shorter documents in a block.
    terms, weights = (
        np.append(documents[name].flatten(), 0) for name in ("indices", "values")
    )
    use_float32 = (
        _sum_document_weights(documents)
        <= precision.tolerance * num_topics / _FLOAT32_RESOLUTION
    )
    use_float32 &= precision.single and priors.min() >= _FLOAT32_MIN_PRIOR
    inactive_thresholds = np.where(
        use_float32, _FLOAT32_NEGLIGIBLE_WEIGHT, _NEGLIGIBLE_WEIGHT
    )

    gamma = np.full((len(documents), num_topics), start)
    is_unconverged = np.ones(len(documents), bool)
    topic_counts = np.full(len(documents), num_topics)
    is_inactive = np.zeros(gamma.shape, bool)

    def process_next_block(queue: np.ndarray, iterations: range) -> int:
        factor_matrix = factors_f32 if use_float32[queue[0]] else factors_f64
        num_block_topics = int(topic_counts[queue[0]])
        positions = np.arange(max(lengths[queue[0]], 1))[:, None]
        row_bytes = (
            (len(positions) + _WORKING_ARRAYS)
            * num_block_topics
            * factor_matrix.itemsize
        )
        block_size = min(max(_BLOCK_BYTES // row_bytes, 1), len(queue))
        # Duplicate the row of a single-document block, or NumPy would sum it in a different order.
        rows = np.resize(queue[:block_size], max(block_size, 2))
        entry_indices = np.where(
            positions < lengths[rows], offsets[rows] + positions, -1
        )
        term_ids = terms.take(entry_indices)
        if num_block_topics < num_topics:
            topic_ids = np.argsort(is_inactive[rows], axis=1, kind="stable")[
                :, :num_block_topics
            ].T.copy()
            factors = factor_matrix.take(
                topic_ids[:, None] * factor_matrix.shape[1] + term_ids, mode="clip"
            )
        else:
            topic_ids = np.arange(num_block_topics)[:, None]
            factors = factor_matrix.take(term_ids, axis=1, mode="clip")
        flat_indices = rows * num_topics + topic_ids
        block_gamma, is_unconverged[rows] = _update_block(
            gamma.take(flat_indices),
            factors,
            weights.take(entry_indices),
            priors[topic_ids],
            precision._replace(
                tolerance=precision.tolerance * num_topics / num_block_topics
            ),
            iterations,
        )
        gamma.put(flat_indices, block_gamma)
        is_inactive.put(
            flat_indices, block_gamma - priors[topic_ids] < inactive_thresholds[rows]
        )
        return block_size

    pending, iterations = np.argsort(-lengths, kind="stable"), range(_INITIAL_UPDATES)
    while len(pending):
        group_keys = 2 * topic_counts[pending] + use_float32[pending]
        for group_key in np.unique(group_keys):
            queue = pending[group_keys == group_key]
            while len(queue):
                queue = queue[process_next_block(queue, iterations) :]
        pending = pending[is_unconverged[pending]]
        topic_counts[pending] = _padded_active_topic_counts(is_inactive[pending])
        iterations = range(
            iterations.stop,
            iterations.stop + max(iterations.stop // 6 * 2, _MIN_UPDATES),
        )
    return gamma


def _padded_active_topic_counts(is_inactive: np.ndarray) -> np.ndarray:
    """Return the number of topics to update per document: its active count, padded to a bucket size."""
    num_topics = is_inactive.shape[1]
    bucket_sizes = np.minimum(
        [*(_FEW_TOPICS * multiple for multiple in (1, 2, 3, 4)), num_topics], num_topics
    )
    num_active = num_topics - np.count_nonzero(is_inactive, axis=1)
    return np.where(
        num_active > 0,
        bucket_sizes[np.searchsorted(bucket_sizes, num_active)],
        num_topics,
    )


def _update_block(
    gamma: np.ndarray,
    term_factors: np.ndarray,
    weights: np.ndarray,
    prior: np.ndarray,
    precision: Precision,
    iterations: range,
) -> tuple[np.ndarray, np.ndarray]:
    """Run the given iterations on a block and return gamma and a mask of unconverged documents.

    Documents lie along the last axis, so each operation is one long vectorized loop over them. A
    document's rounding is then independent of its padding and of the other documents in the block.
    """
    gamma, weights = gamma.astype(term_factors.dtype), weights.astype(
        term_factors.dtype
    )
    priors = np.full_like(gamma, prior)
    change_threshold = precision.tolerance * len(gamma)
    min_likelihood = max(_MIN_LIKELIHOOD, float(np.finfo(gamma.dtype).tiny))

    def update_gamma(prev_gamma: np.ndarray) -> np.ndarray:
        factors = _exp_digamma(prev_gamma, precision)
        ratios = np.einsum("twd,td->wd", term_factors, factors)
        ratios += min_likelihood
        np.divide(weights, ratios, out=ratios)
        factors *= np.einsum("twd,wd->td", term_factors, ratios)
        factors += priors
        return factors

    converged_gamma = np.empty_like(gamma)
    is_unconverged = np.ones(gamma.shape[1], bool)
    num_unconverged = len(is_unconverged)
    iteration = iterations.start
    while num_unconverged and iteration < iterations.stop:
        extrapolate = precision.leaps and iteration < 2 * _MAX_EXTRAPOLATIONS
        iteration += 1 + extrapolate
        prev_gamma = update_gamma(gamma) if extrapolate else gamma
        next_gamma = update_gamma(prev_gamma)
        step = next_gamma - prev_gamma
        (converged,) = (
            is_unconverged & ~(np.abs(step).sum(axis=0) > change_threshold)
        ).nonzero()
        if len(converged):
            converged_gamma[:, converged], is_unconverged[converged] = (
                next_gamma[:, converged],
                False,
            )
            num_unconverged -= len(converged)
        if extrapolate:
            # A topic that falls to its prior never recovers, so extrapolation may at most halve it.
            floor = np.maximum(next_gamma * 0.5, priors)
            next_gamma = np.maximum(
                gamma + _squarem_extrapolate(prev_gamma - gamma, step), floor
            )
        gamma = next_gamma
    return np.where(is_unconverged, gamma, converged_gamma), is_unconverged


def _squarem_extrapolate(first_step: np.ndarray, second_step: np.ndarray) -> np.ndarray:
    """Extrapolate two successive steps with the SQUAREM rule of Varadhan and Roland (2008)."""
    step_diff = second_step - first_step
    step_sq_norm, diff_sq_norm = (
        np.einsum("td,td->d", v, v) for v in (first_step, step_diff)
    )
    step_length = np.sqrt(step_sq_norm / (diff_sq_norm + 1e-20)).clip(
        1, _MAX_EXTRAPOLATION_STEP
    )
    return step_length * (first_step + first_step + step_length * step_diff)


def _dirichlet_kl_divergence(gamma: np.ndarray, prior: float) -> float:
    """Sum the Kullback-Leibler divergence of each row's Dirichlet from the symmetric prior."""
    num_docs, num_topics = gamma.shape
    normalizers = _log_gamma(gamma.sum(axis=1)).sum() - _log_gamma(gamma).sum()
    prior_normalizers = num_docs * (
        math.lgamma(num_topics * prior) - num_topics * math.lgamma(prior)
    )
    elog_theta = dirichlet_expectation(gamma, _RESUMABLE_PRECISION)
    return normalizers - prior_normalizers + ((gamma - prior) * elog_theta).sum()


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Approximate log-gamma with Stirling's series at x + 4 and the downward recurrence."""
    shifted = x + 4
    series = (
        (shifted - 0.5) * np.log(shifted)
        - shifted
        + (1 / 12 - shifted**-2 / 360) / shifted
    )
    return series + math.log(2 * math.pi) / 2 - np.log(x * (x + 1) * (x + 2) * (x + 3))


def _exp_digamma(x: np.ndarray, precision: Precision) -> np.ndarray:
    """Compute exp(digamma(x)) without taking a logarithm.

    For float32, this uses a minimax fit at x + 1 and one step of the downward recurrence.
    """
    if x.dtype != np.float32:
        result = np.exp(_digamma_minus_log(x, precision))
        result *= x + precision.shift
        return result
    inverse = x + _EXCESS_SHIFT
    np.divide(1, inverse, out=inverse)
    leading_coeff, *lower_coeffs = reversed(_EXCESS_SERIES)
    result = inverse * leading_coeff
    for coeff in lower_coeffs:
        result += coeff
        result *= inverse
    result += 0.5
    result += x
    result *= np.exp(np.divide(-1, x, out=inverse), out=inverse)
    return result


def _digamma(x: np.ndarray, precision: Precision) -> np.ndarray:
    """Approximate digamma with the asymptotic series at x plus an even shift, then recur downward."""
    return np.log(x + precision.shift) + _digamma_minus_log(x, precision)


def _digamma_minus_log(x: np.ndarray, precision: Precision) -> np.ndarray:
    result = x + precision.shift
    inverse = 1 / result
    inverse_sq = inverse * inverse
    leading_coeff, *lower_coeffs = reversed(_DIGAMMA_SERIES[: precision.terms])
    series = inverse_sq * leading_coeff
    for coeff in lower_coeffs:
        series += coeff
        series *= inverse_sq
    np.multiply(inverse, -0.5, out=result)
    result -= series

    # Pair recurrence terms from both ends: 1 / (x + i) + 1 / (x + last - i) has numerator 2x + last.
    last = precision.shift - 1
    numerator = np.add(x, last, out=inverse)
    product = np.multiply(x, numerator, out=inverse_sq)
    numerator += x
    for step in range(precision.shift // 2):
        if step:
            product += last + 1 - 2 * step
        result -= np.divide(numerator, product, out=series)
    return result
