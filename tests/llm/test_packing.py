import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stationmart.llm.packing import assemble_sequences, pack_pieces
from stationmart.llm.packing_plan import plan_bins
from stationmart.llm.tokens import tokenize_pieces, vocabulary_path
from tests.llm.support import (
    make_corpus,
    to_row_multiset,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def validate_and_count_bins(histogram, capacity, n_groups=128):
    """Assert that the packing plan contains exactly the histogram's items, and return its bin count."""
    plan = plan_bins(histogram, capacity, n_groups)
    packed_counts = Counter()
    for bins in plan:
        assert (
            0
            <= bins.free
            == capacity - sum(length * n for length, n in bins.content)
            < capacity
        )
        for length, n in bins.content:
            packed_counts[length] += n * bins.count
    assert packed_counts == Counter(histogram)
    return sum(bins.count for bins in plan)


def test_plan_is_optimal_where_best_fit_needs_700_bins():
    assert validate_and_count_bins({380: 600, 310: 1200}, 1000, n_groups=3) == 600


@pytest.mark.parametrize("copies", [1, 10**7])
def test_bin_count_is_near_lower_bound_at_any_scale(copies):
    rng = random.Random(0)
    length_counts = Counter(
        min(math.ceil(rng.lognormvariate(6.4, 1)), 4096) for _ in range(20_000)
    )
    histogram = {length: n * copies for length, n in length_counts.items()}
    assert (
        validate_and_count_bins(histogram, 4096)
        <= 1.001 * sum(length * n for length, n in histogram.items()) / 4096
    )


def test_length_rounding_does_not_prevent_items_from_sharing_a_bin():
    assert validate_and_count_bins({51: 1, 50: 98, 49: 1}, 100, n_groups=1) == 50


@pytest.mark.parametrize("seed", range(20))
def test_plan_packs_all_items_of_random_histograms(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 4, 13, 100])
    histogram = Counter(rng.randint(1, capacity) for _ in range(rng.randint(0, 300)))
    assert (
        validate_and_count_bins(histogram, capacity, rng.choice([1, 5, 128]))
        <= histogram.total()
    )


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piece_token_ids_match_full_text_tokenization(spark, vocabulary):
    rng = random.Random(0)
    fragments = [
        *"aZ.,!?' \n\x1c\xa0 ́İΣß7中가\U0001f600",
        "'s",
        "'LL",
        "<|endoftext|>",
        "Word",
    ]
    rows = edge_case_documents() + [
        (n, "".join(rng.choices(fragments, k=80))) for n in range(300)
    ]
    tokenizer = Tokenizer.from_file(str(vocabulary_path(vocabulary)))
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, piece in enumerate(
            np.split(token_ids, range(64, len(token_ids), 64))
        ):
            expected.append(
                (doc_id, piece_index, 64 * piece_index, len(piece), piece.tobytes())
            )

    pieces = tokenize_pieces(
        with_conflicting_columns(make_corpus(spark, rows)),
        vocabulary_path(vocabulary),
        64,
        end_id=1,
    )
    assert to_row_multiset(pieces, "*") == to_row_multiset(expected)


def test_sequences_are_contiguous_and_preserve_all_pieces(spark):
    rows = edge_case_documents()[:-1] + [
        (n, generate_text(n, n % 97) if n % 3 else "a copy") for n in range(400)
    ]
    pieces = tokenize_pieces(
        make_corpus(spark, rows), vocabulary_path("word_bpe_49k.json"), 128, end_id=1
    ).cache()
    packed = pack_pieces(pieces, 128).cache()

    assert to_row_multiset(packed, *pieces.columns) == to_row_multiset(pieces, "*")
    expected = defaultdict(bytes)
    for row in packed.orderBy("offset").collect():
        assert (
            4 * row.offset == len(expected[row.sequence_id]) <= 4 * (128 - row.length)
        )
        expected[row.sequence_id] += row.ids
    assert to_row_multiset(
        assemble_sequences(packed), "sequence_id", "ids"
    ) == to_row_multiset(expected.items())
    assert len(expected) <= 1.02 * sum(map(len, expected.values())) / (4 * 128)


def test_accepts_empty_input_and_rejects_invalid_piece_lengths(spark):
    empty_df = tokenize_pieces(
        make_corpus(spark, []), vocabulary_path("word_bpe_49k.json"), 8, end_id=1
    )
    assert pack_pieces(empty_df, 8).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(spark.createDataFrame([(9,), (None,), (8,)], "length int"), 8)
