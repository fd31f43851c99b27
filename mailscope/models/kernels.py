"""Vectorized NumPy/Arrow kernels that process one batch of cleaned messages inside a Spark task."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Field dtypes of a packed batch. ``term`` concatenates the term occurrences of all examples, and ``size`` is the
# number of occurrences per example. An example's score is intercept + ``scale`` * sum(idf * weight) over them.
PACKED_TYPES = {"label": "i1", "scale": "f8", "size": "i4", "term": "i4"}

# Dirichlet prior for the topic-word and email-topic distributions, and the number of E-step iterations per email.
_TOPIC_PRIOR = 0.1
_TOPIC_REFINEMENTS = 10

# Approximate number of entries per tile, chosen so that a tile's vectors fit in the CPU cache.
_TILE_ENTRIES = 16_384


class WordCounts:
    """Sparse per-message word counts for one batch.

    Entries are sorted by message and then alphabetically by word. This fixes the summation order within a
    message regardless of its batch, so identical texts get bitwise-identical scores.
    """

    def __init__(self, texts: pa.Array) -> None:
        tokens = pc.split_pattern(texts, " ")
        encoded = tokens.flatten().dictionary_encode()
        sort_order = pc.sort_indices(encoded.dictionary).to_numpy()
        word_idx = np.argsort(sort_order)[encoded.indices.to_numpy()]
        keys, self.n = np.unique(
            pc.list_parent_indices(tokens).to_numpy() << 32 | word_idx,
            return_counts=True,
        )
        self.message = keys >> 32
        self.word = keys & 0xFFFFFFFF
        self.words = encoded.dictionary.take(sort_order)
        self.n_messages = len(texts)

    def features(
        self, terms: pa.RecordBatch, unit_length: bool
    ) -> tuple[np.ndarray, ...]:
        """Return the message index, term index, count and TF-IDF value of each entry found in ``terms``."""
        term_to_word = (
            pc.index_in(terms["term"], value_set=self.words).fill_null(-1).to_numpy()
        )
        matched_terms = np.flatnonzero(term_to_word >= 0)
        word_to_term = np.full(len(self.words), -1)
        word_to_term[term_to_word[matched_terms]] = matched_terms

        term_idx = word_to_term[self.word]
        in_vocab = term_idx >= 0
        message_idx = self.message[in_vocab]
        term_idx = term_idx[in_vocab]
        counts = self.n[in_vocab]
        tfidf = counts * terms["idf"].to_numpy()[term_idx]
        if unit_length:
            norms = np.sqrt(np.bincount(message_idx, tfidf * tfidf, self.n_messages))
            tfidf = tfidf / np.where(norms > 0, norms, 1)[message_idx]
        return message_idx, term_idx, counts, tfidf


def weighted_sums(
    texts: pa.Array,
    model_ids: pa.ListArray,
    vocabularies: Mapping[int, tuple[pa.RecordBatch, bool]],
) -> pa.ListArray:
    """Compute the dot product of features and weights for each message and each of its models."""
    counts = WordCounts(texts)
    flat_model_ids = model_ids.flatten()
    parent_idx = pc.list_parent_indices(model_ids).to_numpy()
    sums = np.zeros(len(flat_model_ids))
    for model_id in vocabularies.keys() & flat_model_ids.unique().to_pylist():
        terms, unit_length = vocabularies[model_id]
        message_idx, term_idx, _, tfidf = counts.features(terms, unit_length)
        message_sums = np.bincount(
            message_idx, tfidf * terms["weight"].to_numpy()[term_idx], len(texts)
        )
        output_idx = pc.indices_nonzero(pc.equal(flat_model_ids, model_id)).to_numpy()
        sums[output_idx] = message_sums[parent_idx[output_idx]]
    return _group_by_message(pa.array(sums), parent_idx, len(texts))


def feature_lists(
    texts: pa.Array, terms: pa.RecordBatch, unit_length: bool
) -> pa.ListArray:
    """Return each message's in-vocabulary terms as a list of ``(term, n, feature, weight)`` structs."""
    row_idx, term_idx, counts, tfidf = WordCounts(texts).features(terms, unit_length)
    fields = [
        terms["term"].take(term_idx),
        counts,
        tfidf,
        terms["weight"].take(term_idx),
    ]
    return _group_by_message(
        pa.StructArray.from_arrays(fields, ["term", "n", "feature", "weight"]),
        row_idx,
        len(texts),
    )


def pack_examples(examples: pa.RecordBatch, terms: pa.RecordBatch) -> pa.RecordBatch:
    """Pack ``text, label`` rows into a single row of binary columns, with L2 normalization factors."""
    message_idx, term_idx, counts, tfidf = WordCounts(examples["text"]).features(
        terms, unit_length=False
    )
    norms = np.sqrt(np.bincount(message_idx, tfidf * tfidf, len(examples)))
    scale = 1 / np.where(norms > 0, norms, 1)
    size = np.bincount(message_idx, counts, len(examples))
    arrays = examples["label"], scale, size, np.repeat(term_idx, counts)
    return pa.record_batch(
        {
            name: [np.asarray(array, dtype).tobytes()]
            for (name, dtype), array in zip(PACKED_TYPES.items(), arrays)
        }
    )


def feature_sums(
    packed: pa.StructScalar, idf: np.ndarray, point: np.ndarray
) -> np.ndarray:
    """Sum the feature values of a packed batch by term."""
    _, scale, size, term_idx = _unpack(packed)
    return idf * np.bincount(term_idx, np.repeat(scale, size), len(idf))


def logistic_sums(
    packed: pa.StructScalar, idf: np.ndarray, point: np.ndarray
) -> np.ndarray:
    """Return the summed log-loss gradient at ``point`` (weights, then intercept), followed by the summed loss."""
    label, scale, size, term_idx = _unpack(packed)
    sums = np.zeros(len(label))
    sums[size > 0] = np.add.reduceat(
        (idf * point[:-1]).take(term_idx), (np.cumsum(size) - size)[size > 0]
    )
    score = scale * sums + point[-1]
    softplus = np.logaddexp(0, score)
    residual = np.exp(score - softplus) - label
    weight_grad = idf * np.bincount(
        term_idx, np.repeat(scale * residual, size), len(idf)
    )
    return np.append(weight_grad, [residual.sum(), (softplus - label * score).sum()])


def pack_rows(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Pack sparse rows into one block of distinct ``terms`` and serialized row ``tiles`` that index into them."""
    # Sort by length: per-row sums are faster over runs of equal-length rows.
    rows = rows.take(pc.sort_indices(pc.list_value_length(rows["features"])))
    features = rows["features"].flatten()
    sizes = pc.list_value_length(rows["features"]).to_numpy()
    terms = features.field("term").dictionary_encode()
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)

    def build_tile(start: int, end: int) -> pa.RecordBatch:
        entry_slice = slice(offsets[start], offsets[end])
        fields = [
            terms.indices[entry_slice].dictionary_encode(),
            features.field("feature")[entry_slice],
        ]
        entries = pa.StructArray.from_arrays(fields, ["place", "feature"])
        tile_features = pa.ListArray.from_arrays(
            offsets[start : end + 1] - offsets[start], entries
        )
        return (
            rows[start:end]
            .drop_columns("features")
            .append_column("features", tile_features)
        )

    _, tile_starts = np.unique(offsets[:-1] // _TILE_ENTRIES, return_index=True)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, build_tile(0, 1).schema, options=options) as writer:
        for start, end in pairwise([*tile_starts, len(rows)]):
            writer.write_batch(build_tile(start, end))
    distinct_terms = pa.ListArray.from_arrays(
        [0, len(terms.dictionary)], terms.dictionary
    )
    return pa.record_batch(
        {"terms": distinct_terms, "tiles": [sink.getvalue().to_pybytes()]}
    )


class SparseTile:
    """A tile of sparse ``rows``. Each entry has a ``row`` index, a ``value`` and a term vector in ``vectors``.

    ``places`` holds the indices of the tile's distinct terms in the block's term list.
    """

    def __init__(self, tile: pa.RecordBatch, term_vectors: np.ndarray | None) -> None:
        encoded_terms, values = tile["features"].flatten().flatten()
        self.rows = tile.drop_columns("features")
        self.sizes = pc.list_value_length(tile["features"]).to_numpy()
        self.row = np.repeat(np.arange(len(tile)), self.sizes)
        self.value = values.to_numpy()
        self.places = encoded_terms.dictionary.to_numpy()
        self._term = encoded_terms.indices.to_numpy().astype(np.intp)
        if term_vectors is not None:
            self.vectors = term_vectors.take(self.places, axis=0).take(
                self._term, axis=0
            )

    def per_row(self, entry_values: np.ndarray, axis: int = 0) -> np.ndarray:
        """Sum per-entry values by row."""
        return np.add.reduceat(entry_values, np.cumsum(self.sizes) - self.sizes, axis)

    def per_term(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry vectors by term, in the order of ``places``."""
        return np.array(
            [np.bincount(self._term, column) for column in entry_values.T]
        ).T


def unpack_rows(
    block: pa.StructScalar, term_vectors: np.ndarray | None
) -> Iterator[SparseTile]:
    """Deserialize a block's tiles. ``term_vectors``, if given, has one row per term in the block."""
    reader = pa.ipc.open_stream(
        block["tiles"].as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    )
    return (SparseTile(tile, term_vectors) for tile in reader)


def plain_features(entries: SparseTile) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's value unchanged, with empty per-row statistics."""
    return entries.value[:, None], np.zeros((len(entries.rows), 0))


def logistic_residuals(
    intercept: float, entries: SparseTile
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's contribution to the log-loss gradient, and each row's residual and loss."""
    label = entries.rows["label"].to_numpy()
    score = entries.per_row(entries.value * entries.vectors[:, 0]) + intercept
    softplus = np.logaddexp(0, score)
    residual = np.exp(score - softplus) - label
    return (entries.value * residual[entries.row])[:, None], np.column_stack(
        [residual, softplus - label * score]
    )


def seed_centres(
    seeds: list[int], entries: SparseTile
) -> tuple[np.ndarray, np.ndarray]:
    """Initialize each cluster with only its seed ``point``, in the output format of :func:`nearest_centres`."""
    is_seed = entries.rows["point"].to_numpy()[:, None] == seeds
    # Upper bound on the cost: the squared distance between unit vectors is at most 4.
    cost = 4.0 * entries.rows["n"].to_numpy()
    return entries.value[:, None] * is_seed[entries.row], np.column_stack(
        [is_seed.argmax(axis=1), cost, is_seed]
    )


def nearest_centres(
    sizes: np.ndarray, squares: np.ndarray, entries: SparseTile
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each unit-length point, weighted by ``n``, to its nearest centroid.

    Clusters are given as vector sums, sizes and the squared norms of those sums. Returns each entry's contribution
    to the sums, and each point's cluster index, weighted squared distance and contribution to each cluster size.
    """
    dot_products = entries.per_row(entries.value[:, None] * entries.vectors)
    divisor = np.maximum(sizes, 1)
    sq_dists = np.where(
        sizes > 0, 1 - 2 * dot_products / divisor + squares / divisor**2, np.inf
    ).clip(0)
    nearest = sq_dists.argmin(axis=1)
    n = entries.rows["n"].to_numpy()
    weights = np.eye(len(sizes))[nearest] * n[:, None]
    return entries.value[:, None] * weights[entries.row], np.column_stack(
        [nearest, n * sq_dists.min(axis=1), weights]
    )


def seed_topics(
    seeds: list[int], n_emails: int, entries: SparseTile
) -> tuple[np.ndarray, np.ndarray]:
    """Initialize each topic as half seed ``email``, half corpus, in the output format of :func:`expected_topics`."""
    topic_weights = (
        1 + n_emails * (entries.rows["email"].to_numpy()[:, None] == seeds)
    ) / (2 * len(seeds))
    counts = entries.value[:, None] * topic_weights[entries.row]
    return counts, entries.per_row(counts)


def topic_fits(totals: np.ndarray, n_terms: int, counts: np.ndarray) -> np.ndarray:
    """Compute the LDA term-topic weights exp(E[log beta]) from term-topic ``counts`` and per-topic ``totals``."""
    term_weights = _exp_digamma(counts.astype(np.float32) + _TOPIC_PRIOR)
    term_weights /= _exp_digamma(totals + n_terms * _TOPIC_PRIOR)
    return term_weights


def expected_topics(entries: SparseTile) -> tuple[np.ndarray, np.ndarray]:
    """Run the LDA E-step with :func:`topic_fits` weights and return expected topic counts per entry and per email."""
    # Use one row per topic so that operations vectorize over the many entries rather than the few topics.
    term_weights = np.ascontiguousarray(entries.vectors.T)
    term_counts = entries.value.astype(np.float32)
    email_topic_counts = np.ones((len(term_weights), len(entries.rows)), np.float32)
    for _ in range(_TOPIC_REFINEMENTS):
        counts = np.repeat(
            _exp_digamma(email_topic_counts + _TOPIC_PRIOR), entries.sizes, axis=1
        )
        counts *= term_weights
        counts *= term_counts / _sum_rows(counts)
        email_topic_counts = entries.per_row(counts, axis=1)
    return counts.T, email_topic_counts.T.astype(np.float64)


def _sum_rows(matrix: np.ndarray) -> np.ndarray:
    """Sum the rows using four partial sums, which has less rounding error than a single running sum."""
    partial_sums = [sum(matrix[i + 4 :: 4], row) for i, row in enumerate(matrix[:4])]
    return sum(partial_sums[:2]) + sum(partial_sums[2:])


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) with three recurrence steps followed by an asymptotic expansion."""
    return (x + 2.5 + 1 / (24 * (x + 2.5))) * np.exp(-1 / x - 1 / (x + 1) - 1 / (x + 2))


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def as_batch(table: pa.Table) -> pa.RecordBatch:
    """Convert a table, which may be empty, to a single contiguous record batch."""
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.column_names
    )


def _unpack(packed: pa.StructScalar) -> list[np.ndarray]:
    return [
        np.frombuffer(packed[name].as_buffer(), dtype)
        for name, dtype in PACKED_TYPES.items()
    ]


def _group_by_message(
    values: pa.Array, message_idx: np.ndarray, n_messages: int
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(message_idx, np.arange(n_messages + 1)).astype(np.int32), values
    )
