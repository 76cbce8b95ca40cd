import random
import re
from collections import defaultdict

import pytest

from stationmart.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    make_corpus,
    to_row_multiset,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_isolated_session

COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


def items(spark, rows):
    return make_corpus(spark, rows).withColumnRenamed("doc_id", "item_id")


def brute_force_contamination(rows, benchmark, window=13):
    def tokenize(text):
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[words[start : start + length]]
        yield doc_id, len(words), len(hit_positions), sorted(
            matched_ids - {None}
        ), bool(hit_positions) and 20 * len(hit_positions) >= len(words)


@pytest.mark.parametrize("window, broadcast_limit", [(13, "10m"), (6, "-1")])
def test_matches_brute_force_for_items_of_every_length(spark, window, broadcast_limit):
    spark = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    )
    rng = random.Random(window)
    benchmark = [(n, generate_text(n, n)) for n in range(40)] + [
        (40, "la " * 30),
        (41, generate_text(39, 39)),
    ]

    def random_excerpt():
        words = rng.choice(benchmark)[1].split()
        start = rng.choice([0, rng.randint(0, len(words))])
        return (
            rng.choice([" ", ", ", "_\n"])
            .join(words[start : start + rng.randint(5, 30)])
            .replace("k", "K")
        )

    rows = [
        (
            n,
            f"{random_excerpt()} {generate_text(1000 + n, rng.randint(0, 400))} {random_excerpt()}",
        )
        for n in range(150)
    ]
    result = find_contamination(
        make_corpus(spark, rows), items(spark, benchmark), window
    )
    assert to_row_multiset(result, *COLUMNS) == to_row_multiset(
        brute_force_contamination(rows, benchmark, window)
    )


def test_contamination_requires_13_word_match_and_5_percent_overlap(spark):
    words = [f"w{n}" for n in range(20)]
    twelve_words = " ".join(words[3:15])
    thirteen_words = " ".join(words[3:16])
    rows = [
        (1, twelve_words),
        (2, "x " * 247 + thirteen_words),
        (3, "x " * 248 + thirteen_words),
    ]
    docs = with_conflicting_columns(make_corpus(spark, rows))
    benchmark = items(spark, [(7, " ".join(words))])

    actual = to_row_multiset(
        find_contamination(docs, benchmark), "doc_id", "hit_spans", "contaminated"
    )
    assert actual == to_row_multiset(
        [(1, [], False), (2, [(247, 260)], True), (3, [(248, 261)], False)]
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert (clean_df.columns, sorted(row.doc_id for row in clean_df.collect())) == (
        docs.columns,
        [1, 3],
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    benchmark = [
        (1, generate_text(900, 30)),
        (1, generate_text(900, 30)),
        (None, generate_text(901, 20)),
        (2, None),
        (3, "?!"),
    ]
    benchmark.append((4, generate_text(903, 120_000)[-300:]))
    rows = edge_case_documents()
    result = find_contamination(
        with_conflicting_columns(make_corpus(spark, rows)), items(spark, benchmark)
    )
    assert to_row_multiset(result, *COLUMNS) == to_row_multiset(
        brute_force_contamination(rows, benchmark)
    )


def test_empty_tables(spark):
    assert (
        find_contamination(make_corpus(spark, []), items(spark, [(1, "a b")])).collect()
        == []
    )
    result = find_contamination(
        make_corpus(spark, [(1, "a b"), (2, None)]), items(spark, [])
    )
    assert to_row_multiset(result, *COLUMNS) == to_row_multiset(
        [(1, 2, 0, [], False), (2, 0, 0, [], False)]
    )
