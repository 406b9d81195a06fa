"""Score text for toxicity with a factorization machine over hashed terms.

In addition to per-term weights, the model learns pairwise interactions, such as between a harsh word and
the name of a group, each of which is harmless alone. Terms are the lowercased words of a text and their
prefixes, which act as stems. Features are binary, so an insult is not diluted by a long surrounding
text. A term that is frequent in the text sets a second feature.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    crc32,
    explode,
    sqrt,
    try_divide,
    xxhash64,
)

from spokewise.llm.corpus import text_or_empty, select_texts
from spokewise.llm.factorization import FactorizationMachine
from spokewise.llm.words import (
    NOT_ALPHANUMERIC,
    chunk_ranges,
    hash_strings,
    iter_chunks,
    mark_run_starts,
    runs,
    split_words,
)
from spokewise.workspace import discard, write_through

THRESHOLD = 0.3
_STEM_CHARS = 4
# A term is frequent in a text if it occurs at least twice and makes up at least this fraction of its words.
_FREQUENT_TERM_RATIO = 0.005
_TERM_BITS = 31
_MAX_BROADCAST_LABELS = 1_000_000
# Feature selection thresholds: a term's minimum number of toxic examples and its minimum lift over chance.
_MIN_TOXIC_EXAMPLES, _MIN_LIFT = 2, 1.15
# Terms in fewer toxic examples than this are so numerous that they must also reach a minimum z-score.
# More common terms are exempt, since one term of a toxic pair carries little signal on its own.
_RARE_BELOW, _MIN_DEVIATIONS = 20, 3.0


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_examples`` and ``max_terms`` bound the memory used by a single process."""

    max_examples: int = 40_000
    max_terms: int = 2_000
    rank: int = 4
    # The first fit uses this penalty to prune terms. The rest are refit with a weaker one to reduce shrinkage.
    penalty: float = 0.5
    final_penalty: float = 0.15


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine whose features are the term hashes in ``terms``."""

    terms: pa.Int32Array
    machine: FactorizationMachine

    def score(self, text: Column) -> Column:
        """Return the probability that the text is toxic. The text must not be null."""

        def score_chunk(chunk: pa.Array) -> np.ndarray:
            return self.machine.probabilities(
                *_get_feature_indices(_hash_terms(chunk), self.terms), len(chunk)
            )

        @arrow_udf("double")
        def toxicity(batch: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [score_chunk(batch.slice(*chunk)) for chunk in chunk_ranges(batch)]
                )
            )

        return toxicity(text)


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% holdout set used for evaluation; false for a null id."""
    return (crc32(doc_id.cast("string")) % 4).eqNullSafe(2)


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to the documents whose ``doc_id`` has a ``toxic`` label, 0 or 1, in ``labels``.

    Labels are deterministically sampled down to ``max_examples``. Spark hashes the labeled texts and
    selects the ``max_terms`` terms most strongly associated with the label; only those terms are
    collected for each example. Labels with a null id or value are ignored. Duplicate texts are merged
    into one example with their mean label. With no examples, every text scores 0.1.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("double")).dropna()
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "toxic").limit(
        config.max_examples
    )
    can_broadcast = config.max_examples <= _MAX_BROADCAST_LABELS
    labeled_docs = select_texts(docs).join(
        broadcast(sampled_labels) if can_broadcast else sampled_labels, "doc_id"
    )
    deduped = (
        labeled_docs.groupBy("text")
        .agg(avg("toxic").alias("label"))
        .withColumn("order", xxhash64("text"))
    )
    examples = write_through(
        deduped.mapInArrow(_hash_examples, "label double, order long, terms array<int>")
    )
    terms = _select_informative_terms(examples, config.max_terms)

    def filter_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, features = _get_feature_indices(batch["terms"], terms)
            yield batch.set_column(
                2, "terms", _to_list_array(rows, terms.take(features), batch.num_rows)
            )

    filtered_examples = examples.mapInArrow(filter_terms, examples.schema)
    table = filtered_examples.orderBy("order").limit(config.max_examples).toArrow()
    discard(examples)

    def fit(features: pa.Int32Array, penalty: float) -> FactorizationMachine:
        indices = _get_feature_indices(table["terms"].combine_chunks(), features)
        return FactorizationMachine.fit(
            *indices, table["label"].to_numpy(), len(features), config.rank, penalty
        )

    active_terms = terms.filter(fit(terms, config.penalty).used_features())
    return ToxicityModel(active_terms, fit(active_terms, config.final_penalty))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and a ``predicted`` label, which is 1 when ``score >= threshold``.

    Null or empty text scores the same as text with no known terms, and long texts are not
    truncated. Each row is scored on its text alone, so null ids and duplicate rows are preserved,
    and empty input produces empty output. Other columns pass through, but existing ``score`` and
    ``predicted`` columns are overwritten.
    """
    scored = docs.withColumn("score", model.score(text_or_empty()))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`score_toxicity` predicts as non-toxic, with all columns unchanged."""
    return docs.filter(model.score(text_or_empty()) < threshold)


def _select_informative_terms(examples: DataFrame, max_terms: int) -> pa.Int32Array:
    base_rate = examples.agg(avg("label")).first()[0] or 0.0
    exploded = examples.select(explode("terms").alias("term"), "label")
    counts = exploded.groupBy("term").agg(
        F.sum("label").alias("toxic"), (count("*") * base_rate).alias("expected")
    )
    observed = col("toxic")
    expected = col("expected")
    z_score = F.round(
        try_divide(observed - expected, sqrt(expected * (1 - base_rate))), 6
    )
    has_min_lift = observed >= expected * min(_MIN_LIFT, 2 / (1 + base_rate))
    is_common_or_significant = (observed >= _RARE_BELOW) | (z_score >= _MIN_DEVIATIONS)
    candidates = counts.filter(
        (observed >= _MIN_TOXIC_EXAMPLES) & has_min_lift & is_common_or_significant
    )
    return (
        candidates.orderBy(z_score.desc(), "term")
        .limit(max_terms)
        .toArrow()["term"]
        .combine_chunks()
    )


def _hash_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        yield chunk.select(["label", "order"]).append_column(
            "terms", _hash_terms(chunk["text"])
        )


def _hash_terms(chunk: pa.Array) -> pa.ListArray:
    """Return the distinct term hashes of each text."""
    words = split_words(chunk, NOT_ALPHANUMERIC)
    vocabulary, codes = words.vocabulary()
    lowercased = pc.utf8_lower(vocabulary)
    stems = pc.utf8_slice_codeunits(lowercased, 0, _STEM_CHARS).dictionary_encode()
    hashes = np.stack(
        [
            hash_strings(lowercased),
            ~hash_strings(stems.dictionary)[stems.indices.to_numpy()],
        ]
    )
    terms = (hashes >> np.uint64(64 - _TERM_BITS)).astype(np.int64)
    pairs = np.sort(
        np.repeat(np.arange(len(chunk)) << _TERM_BITS, words.counts())
        | terms[:, codes],
        axis=None,
    )
    run_starts, counts = runs(pairs)
    unique_pairs = pairs[run_starts]
    is_frequent = (
        counts
        >= np.maximum(2, _FREQUENT_TERM_RATIO * words.counts())[
            unique_pairs >> _TERM_BITS
        ]
    )
    # Derive a second feature for each frequent term by flipping the lowest bit of its hash.
    pairs = np.sort(np.concatenate([unique_pairs, unique_pairs[is_frequent] ^ 1]))
    rows, term_hashes = np.divmod(pairs[mark_run_starts(pairs)], 1 << _TERM_BITS)
    return _to_list_array(rows, pa.array(term_hashes, pa.int32()), len(chunk))


def _to_list_array(rows: np.ndarray, values: pa.Array, n_rows: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32), values
    )


def _get_feature_indices(
    term_lists: pa.ListArray, terms: pa.Int32Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and feature index of each term in ``term_lists`` that appears in ``terms``."""
    feature_indices = pc.index_in(term_lists.flatten(), terms)
    rows = pc.list_parent_indices(term_lists).filter(feature_indices.is_valid())
    return rows.to_numpy(), feature_indices.drop_null().to_numpy().astype(np.intp)
