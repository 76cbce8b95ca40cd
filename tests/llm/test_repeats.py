import hashlib
import random
from itertools import groupby

import numpy as np
import pytest

from stationmart.llm import queries
from stationmart.llm.repeats import remove_repeats
from stationmart.llm.suffix_sort import sort_suffixes
from tests.llm.support import (
    make_corpus,
    to_row_multiset,
    edge_case_documents,
    generate_text,
    read_documents,
    with_conflicting_columns,
)


def brute_force_remove_repeats(rows, width):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removed_mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            [(run[0], run[-1] + 1) for run in runs],
            kept_bytes,
        )
    return to_row_multiset(results[row] for row in rows)


@pytest.mark.parametrize("seed", range(12))
def test_suffixes_are_sorted_lexicographically(seed):
    rng = random.Random(seed)
    depth = rng.choice([17, 24, 41, 100])
    phrases = [
        bytes(rng.choices(b"\x00ab\xff", k=rng.randint(1, 70)))
        for _ in range(rng.randint(1, 6))
    ]
    data = b"".join(rng.choices(phrases, k=150))
    starts = np.arange(len(data) - depth + 1)

    suffixes, group_starts = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, starts % 2, depth
    )

    keys = [(start % 2, data[start : start + depth]) for start in suffixes]
    assert sorted(suffixes) == list(starts)
    assert keys == sorted(keys)
    assert list(group_starts) == [
        i for i, key in enumerate(keys) if i == 0 or key != keys[i - 1]
    ]


def test_removes_only_repeats_of_at_least_100_bytes(spark):
    passage = generate_text(1, 60, "ka ri to su na")
    rows = [
        (1, f"<{passage}>"),
        (2, f"[{passage[:100]}]"),
        (3, f"({passage[:99]})"),
        (4, passage[:60]),
    ]
    rows.append((5, passage[60:120]))
    removed = dict(
        to_row_multiset(
            remove_repeats(make_corpus(spark, rows)), "doc_id", "removed"
        ).keys()
    )
    assert removed == {1: (), 2: ((1, 101),), 3: (), 4: (), 5: ()}


@pytest.mark.parametrize("width, bucket_stretches", [(100, 4096), (100, 6), (20, 50)])
def test_matches_brute_force_with_and_without_salting(spark, width, bucket_stretches):
    rng = random.Random(width)
    passages = [generate_text(n, rng.randint(4, 50)) for n in range(12)] + [
        "ab" * 200,
        "x" * 101,
        "0123456789" * 12,
    ]
    rows = [
        (
            n,
            " ".join(rng.choices(passages, k=3))
            + generate_text(100 + n, rng.randint(0, 30)),
        )
        for n in range(50)
    ]
    rows += [(60, "qrstuvw" * 16), (61, "z" * 700)]
    result = remove_repeats(make_corpus(spark, rows), width, bucket_stretches)
    assert to_row_multiset(
        result, "doc_id", "removed", "kept"
    ) == brute_force_remove_repeats(rows, width)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [*edge_case_documents(), (907, generate_text(903, 30_000))]
    result = remove_repeats(with_conflicting_columns(make_corpus(spark, rows)))
    assert to_row_multiset(
        result, "doc_id", "removed", "kept"
    ) == brute_force_remove_repeats(rows, 100)
    assert to_row_multiset(result, "bytes", "start") == {("extra", "extra"): len(rows)}


def test_empty_input(spark):
    assert remove_repeats(make_corpus(spark, [])).collect() == []


def test_stored_corpus_digests_match_brute_force(spark, data_root):
    expected = []
    for doc_id, spans, kept_bytes in brute_force_remove_repeats(
        read_documents(data_root / "sf0.001"), 100
    ):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                n_removed + len(kept_bytes),
                n_removed,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert to_row_multiset(
        queries.repeated_passages(spark, str(data_root / "sf0.001")), "*"
    ) == to_row_multiset(expected)
