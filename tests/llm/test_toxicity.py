"""Test the toxicity model on held-out rows. The toxic texts are synthetic."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from spokewise.llm.factorization import FactorizationMachine
from spokewise.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    is_held_out,
    score_toxicity,
    train,
)
from tests.llm.builders import normalize_rows, edge_case_rows, random_text, table


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int").withColumn(
        "text", lit("in the way")
    )


def paired_examples(seeds):
    """Yield examples that are toxic only for specific word pairs, an interaction a linear model cannot express."""
    for seed in seeds:
        rng = random.Random(seed)
        descriptor = rng.choice(["vermin", "rotten", "lovely"])
        target = rng.choice(["martians", "gnomes", "apples"])
        is_toxic = (descriptor, target) in {
            ("vermin", "martians"),
            ("rotten", "gnomes"),
        }
        yield seed, f"{random_text(seed, 10)} {descriptor} {random_text(-seed, 5)} {target}", int(
            is_toxic
        )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, random_text(i, 30, 500) + " you Nitwit" * (i % 6 == 0)) for i in range(300)
    ] + edge_case_rows("harmless")
    label_rows = [(i, int(i % 6 == 0)) for i in range(300)] + [
        (0, 1),
        (None, 1),
        (900, 0),
        (903, None),
    ]
    return train(table(spark, rows), labels(spark, label_rows))


def test_linear_time_scores_match_pairwise_sum():
    rng = np.random.default_rng(0)
    fm = FactorizationMachine(-1.0, rng.normal(size=5), rng.normal(size=(3, 5)))
    features = [0, 2, 3]
    interactions = sum(
        fm.factors[:, a] @ fm.factors[:, b] for a in features for b in features if a < b
    )
    log_odds = np.array([-1.0, -1.0 + fm.weights[features].sum() + interactions])
    assert fm.probabilities(np.ones(3, int), np.array(features), 2) == pytest.approx(
        1 / (1 + np.exp(-log_odds))
    )


def test_factors_learn_interactions_that_linear_model_misses(spark):
    train_rows = list(paired_examples(range(1, 600)))
    test_rows = list(paired_examples(range(1000, 1300)))
    docs = table(spark, [row[:2] for row in train_rows])
    train_labels = labels(spark, [(row[0], row[2]) for row in train_rows])

    def accuracy(rank):
        scored = score_toxicity(
            table(spark, [row[:2] for row in test_rows]),
            train(docs, train_labels, TrainingConfig(rank=rank)),
        )
        predicted = dict(scored.select("doc_id", "predicted").collect())
        return np.mean([predicted[doc_id] == label for doc_id, _, label in test_rows])

    assert accuracy(rank=4) > 0.99
    assert accuracy(rank=0) < 0.9


def test_detects_insult_variants_and_insult_at_end_of_long_text(spark, model):
    rows = [
        (1, random_text(1, 200_000, 500) + " NITWIT, you!"),
        (2, random_text(2, 200_000, 500)),
        (3, "you nitwits"),
    ]
    assert dict(
        score_toxicity(table(spark, rows), model)
        .select("doc_id", "predicted")
        .collect()
    ) == {1: 1, 2: 0, 3: 1}


def test_edge_case_rows(spark, model):
    rows = edge_case_rows("you nitwit")
    docs = table(spark, rows)
    scored = score_toxicity(docs, model).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    filtered = drop_toxic(docs, model)
    assert filtered.columns == docs.columns
    expected = [row for row in rows if "nitwit" not in (row[1] or "")]
    assert normalize_rows(
        filtered.select("doc_id", "text").collect()
    ) == normalize_rows(expected)
    assert score_toxicity(table(spark, []), model).count() == 0


def test_training_is_bounded_and_independent_of_partitioning(spark):
    train_rows = list(paired_examples(range(1, 400)))
    train_labels = labels(spark, [(row[0], row[2]) for row in train_rows])
    config = TrainingConfig(max_examples=300, max_terms=3)
    first, second = (
        train(table(spark, [row[:2] for row in train_rows], n), train_labels, config)
        for n in (1, 5)
    )
    assert len(first.terms) == 3 and first.terms == second.terms
    assert np.array_equal(first.machine.factors, second.machine.factors)


@pytest.mark.parametrize(
    "rated", [[], [(1, 0), (2, 0)]], ids=["no labels", "no toxic labels"]
)
def test_predicts_non_toxic_without_positive_labels(spark, rated):
    docs = table(spark, [(1, "one"), (2, "two")])
    assert [
        row.predicted
        for row in score_toxicity(docs, train(docs, labels(spark, rated))).collect()
    ] == [0, 0]


def test_holdout_split_selects_one_quarter_by_crc32(spark):
    held_out = spark.range(-5, 40).filter(is_held_out(col("id"))).collect()
    assert [row.id for row in held_out] == [
        i for i in range(-5, 40) if zlib.crc32(str(i).encode()) % 4 == 2
    ]
