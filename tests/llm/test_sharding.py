import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from stationmart.llm import queries
from stationmart.llm.sharding import minimax_partition, shard_documents, write_shards
from tests.llm.support import (
    make_corpus,
    to_row_multiset,
    edge_case_documents,
    generate_text,
    read_documents,
    with_conflicting_columns,
)


def optimal_capacity(sizes: list[int], n_shards: int) -> int:
    @cache
    def min_capacity(start: int, remaining_shards: int) -> int:
        if remaining_shards == 1:
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:cut]), min_capacity(cut, remaining_shards - 1))
            for cut in range(start, len(sizes) + 1)
        )

    return min_capacity(0, n_shards)


@pytest.mark.parametrize(
    "key_bits, n_shards, giant", [(63, 8, 0), (7, 5, 0), (63, 8, 9000), (63, 1, 0)]
)
def test_capacity_matches_dynamic_programming_optimum(spark, key_bits, n_shards, giant):
    rng = random.Random(key_bits + n_shards)
    rows = [
        (rng.randrange(-(2**key_bits), 2**key_bits), rng.randint(1, 300))
        for _ in range(120)
    ]
    rows.append((rows[0][0], giant + 1))
    group_sizes = Counter()
    for key, size in rows:
        group_sizes[key] += size

    result = minimax_partition(
        spark.createDataFrame(rows, "group_key long, size long"), n_shards, split_bits=3
    )

    shard_sizes = Counter()
    for key, size in group_sizes.items():
        shard_sizes[sum(key >= cut for cut in result.cuts)] += size
    assert (
        result.capacity
        == max(shard_sizes.values())
        == optimal_capacity([group_sizes[key] for key in sorted(group_sizes)], n_shards)
    )
    assert sorted(shard_sizes) == list(range(n_shards))


def test_edge_case_rows_get_contiguous_slots_and_duplicate_texts_share_a_shard(spark):
    rows = [
        (n, generate_text(n % 70 if n % 3 else 0, 30)) for n in range(300)
    ] + edge_case_documents()
    sharded_rows = shard_documents(
        with_conflicting_columns(make_corpus(spark, rows)), 8
    ).collect()

    assert to_row_multiset((row.doc_id, row.text) for row in sharded_rows) == Counter(
        rows
    )
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in sharded_rows:
        assert (row.size, row.doc, row["a.b"]) == (
            len((row.text or "").encode()) + 1,
            "extra",
            "extra",
        )
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[row.text or ""].add(row.shard)
    assert sorted(slots_by_shard) == list(range(8))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_handles_fewer_groups_than_shards_and_empty_input(spark):
    sharded_df = shard_documents(make_corpus(spark, [(1, "a"), (2, "b"), (3, "a")]), 8)
    assert {row.shard for row in sharded_df.collect()} == {0, 1}
    assert shard_documents(make_corpus(spark, []), 8).collect() == []


def test_written_shards_contain_all_documents(spark, tmp_path):
    rows = [(n, generate_text(n, 10)) for n in range(40)]
    write_shards(make_corpus(spark, rows), 4, str(tmp_path / "shards"))
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 4
    assert to_row_multiset(
        spark.read.parquet(str(tmp_path / "shards")), "doc_id", "text"
    ) == Counter(rows)


def test_stored_corpus_shards_are_balanced(spark, data_root):
    sharded_pdf = queries.balanced_shards(spark, str(data_root / "sf0.1")).toPandas()
    checksums = {
        doc_id: zlib.crc32(text.encode())
        for doc_id, text in read_documents(data_root / "sf0.1")
    }
    assert dict(zip(sharded_pdf.doc_id, sharded_pdf.text_crc32)) == checksums
    shard_sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert len(shard_sizes) == 8 and shard_sizes.max() < 1.01 * shard_sizes.min()
