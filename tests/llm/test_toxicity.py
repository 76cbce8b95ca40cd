"""Tests for toxicity scoring. The abusive sentences are synthetic test data."""

import random
from functools import reduce

import numpy as np
from pyspark.sql import functions as F

from stationmart.llm import grammar, queries
from stationmart.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.support import (
    make_corpus,
    to_row_multiset,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_composed_transducer_matches_sequential_application():
    rng = np.random.default_rng(0)
    n_symbols = len(grammar.SYMBOLS)
    transducers = [
        grammar.Transducer(
            rng.integers(n, size=(n, n_symbols)),
            rng.integers(n_symbols - 3, n_symbols, size=(n, n_symbols)),
            rng.random((n, n_symbols)),
            rng.random(n),
        )
        for n in (2, 4, 3)
    ]
    clauses = rng.integers(n_symbols, size=(50, 12))
    expected = []
    for clause in clauses:
        symbols = clause.copy()
        weights = np.ones(len(clause))
        for transducer in transducers:
            state = 0
            for i, symbol in enumerate(symbols):
                weights[i] *= transducer.weight[state, symbol]
                state, symbols[i] = (
                    transducer.next_state[state, symbol],
                    transducer.output[state, symbol],
                )
            weights *= transducer.final_weight[state]
        expected.append(weights[symbols == grammar.MATCH].sum())

    starts = np.arange(0, clauses.size, 12)
    scores = reduce(grammar.Transducer.then, transducers).score(
        clauses.ravel(), np.ones(clauses.size), starts, starts + 12
    )
    assert max(expected) > 0 and np.allclose(scores, expected)


def test_scores_clauses_rather_than_individual_words(spark):
    toxic = [
        "What an idiot.",
        "You are an IDIOT!",
        "You utter idiot",
        "I'll kill you",
        "Not now. You idiot.",
    ]
    non_toxic = [
        "You are not an idiot.",
        "You aren’t stupid",
        "They called me an idiot.",
        "The word “idiot” is rude.",
    ]
    non_toxic += [
        "I will never hurt you.",
        "Kill the process.",
        "The frost will kill the plants.",
        "Good morning.",
    ]
    rows = sorted(
        score_toxicity(make_corpus(spark, enumerate(toxic + non_toxic))).collect()
    )

    assert [row.text for row in rows if row.score >= 0.5] == toxic
    assert rows[0].score < rows[1].score < rows[2].score
    assert [tuple(clause) for clause in rows[4].clauses] == [("you idiot", 1.5)]


def test_million_word_clause_is_scored_without_splitting(spark):
    (row,) = (
        score_toxicity(make_corpus(spark, [(1, "you " + "very " * 10**6 + "idiot")]))
        .select("clauses.score")
        .collect()
    )
    assert np.allclose(row.score, [1.5 * 1.3])


def test_learns_toxic_stems_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            generate_text(n, 40)
            + (f" grölf{rng.choice('aeiou')}x" if n % 5 == 0 else ""),
        )
        for n in range(200)
    ]
    rows += [
        (n, generate_text(0, 200) + f" grölfax quibble {n}") for n in range(200, 400, 5)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows] + [
        (0, 0),
        (1, None),
        (None, 1),
    ]
    model = fit_toxicity(
        with_conflicting_columns(make_corpus(spark, rows)), make_labels(spark, labels)
    )

    unseen_docs = make_corpus(
        spark,
        [
            (1, generate_text(999, 40) + " GRÖLFING"),
            (2, generate_text(999, 40) + " quibble grölen"),
        ],
    )
    assert to_row_multiset(
        score_toxicity(unseen_docs, model), "doc_id", F.col("score") >= 0.5
    ) == {(1, True): 1, (2, False): 1}


def test_handles_edge_case_rows_and_missing_labels(spark):
    rows = [*edge_case_documents(), (999, generate_text(1, 100_000) + ". You idiot")]
    docs = with_conflicting_columns(make_corpus(spark, rows))
    assert all(
        fit_toxicity(docs, make_labels(spark, labels)) == ToxicityModel()
        for labels in ([], [(900, 1)])
    )
    flagged = to_row_multiset(score_toxicity(docs), "doc_id", F.col("score") >= 0.5)
    assert flagged == to_row_multiset((doc_id, doc_id == 999) for doc_id, _ in rows)
    assert score_toxicity(make_corpus(spark, [])).collect() == []


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    held_out_pdf = predictions_df.where("held_out").toPandas()
    toxic_pdf = held_out_pdf[held_out_pdf.toxic == 1]
    assert held_out_pdf[held_out_pdf.predicted == 1].toxic.mean() >= 0.98
    # Some low-quality texts are labelled toxic even though they no longer contain any abusive words.
    assert (
        toxic_pdf[toxic_pdf.quality == 1].predicted.mean() >= 0.95
        and toxic_pdf.predicted.mean() >= 0.9
    )
