"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and an exact, tiled comparison of the fingerprints.

Distinct fingerprints are packed into tiles by population count (popcount). Two tiles are compared exhaustively by
Hamming distance, unless their popcounts differ by more than the radius.

Popcount pruning alone would leave a constant fraction of all pairs. The 64 bits are therefore split into
`radius + 1` bands, and for each band the fingerprints are hash-partitioned by its value into buckets of bounded
size, called *sheets*. Fingerprints within the radius match on at least one band, so they share a sheet, and the
cost grows only with the number of sheets.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationmart.llm.batches import (
    WHITE_SPACE,
    Words,
    iter_text_chunks,
    concat_ranges,
    run_starts,
    build_translation_table,
)
from stationmart.llm.components import label_components, local_components
from stationmart.llm.documents import (
    IDENTITY_COLUMNS,
    wrap_documents,
    as_bytes,
    identity_columns,
    materialize_with_shuffle_cleanup,
    unwrap_documents,
)
from stationmart.operators.lookup import lookup_join
from stationmart.sources.scratch import release

HASH_SEED = 42
TILE_SIZE = 512
SHEET_SIZE = 16_384
_TRANSLATION_TABLE = build_translation_table(WHITE_SPACE)
_SHINGLE_BATCH_SIZE = 1 << 15
_TILE_PAIR_BATCH_SIZE = 16


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `radius`.

    Returns one row per input row, without the text: `doc_id`, the identity columns, the `fingerprint`, the smallest
    id in the component as `component_id`, and `is_first`, which marks the component's first document.

    Null texts and texts without words have fingerprint 0, which is matched like any other. A component with only
    null ids has a null `component_id`. Duplicate rows get the same result. Other columns are ignored.
    """
    fingerprints = docs.select(
        "doc_id",
        *identity_columns(),
        fingerprint(as_bytes(), shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize_with_shuffle_cleanup(fingerprints, "fingerprints")
    first_doc = F.min(F.struct(*IDENTITY_COLUMNS, "doc_id")).alias("first")
    distinct_fingerprints = materialize_with_shuffle_cleanup(
        fingerprints.groupBy("fingerprint").agg(first_doc), "distinct-fingerprints"
    )
    labels = label_components(link_fingerprints(distinct_fingerprints, radius))

    labelled = distinct_fingerprints.join(
        labels.toDF("fingerprint", "label"), "fingerprint"
    )
    representatives = materialize_with_shuffle_cleanup(
        labelled.groupBy("label").agg(F.min("first").alias("leader")), "leaders"
    )
    linked = lookup_join(labels, representatives, ["label"]).select(
        F.col("node").alias("fingerprint"), "leader"
    )
    components = distinct_fingerprints.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("leader", "first")
    )
    components = materialize_with_shuffle_cleanup(
        components.toDF("fingerprint", "leader"), "groups"
    )
    release(distinct_fingerprints, labels, representatives)

    is_first = (F.col("leader.doc_rank") == F.col("doc_rank")) & (
        F.col("leader.doc_hash") == F.col("doc_hash")
    )
    return lookup_join(fingerprints, components, ["fingerprint"]).select(
        "doc_id",
        *IDENTITY_COLUMNS,
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        is_first.alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep one unmodified row with the smallest id from each component found by `find_near_duplicates`."""
    representatives = (
        find_near_duplicates(docs, shingle_words, radius)
        .filter("is_first")
        .select(*IDENTITY_COLUMNS)
    )
    return unwrap_documents(
        wrap_documents(docs)
        .join(representatives, IDENTITY_COLUMNS, "left_semi")
        .dropDuplicates(IDENTITY_COLUMNS)
    )


def fingerprint(text_bytes: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash: a long with the bits set in more than half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words` is one shingle.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        chunk_fingerprints = [
            _simhash(Words.split(chunk, _TRANSLATION_TABLE), shingle_words)
            for _, chunk in iter_text_chunks(texts)
        ]
        return pa.chunked_array(chunk_fingerprints, pa.int64()).combine_chunks()

    return simhash(text_bytes)


def link_fingerprints(
    distinct_fingerprints: DataFrame,
    radius: int,
    tile_size: int = TILE_SIZE,
    sheet_size: int = SHEET_SIZE,
) -> DataFrame:
    """Return edges (`a`, `b`) that give the same connected components as all `fingerprint` pairs within `radius`."""
    if not 0 <= radius < 64:
        raise ValueError("radius must be from 0 to 63")
    n_sheets = max(math.ceil(distinct_fingerprints.count() / sheet_size), 1)
    value = F.col("fingerprint")
    band_bounds = [64 * band // (radius + 1) for band in range(radius + 2)]
    bands = [
        F.shiftrightunsigned(F.shiftleft(value, low), 64 - high + low)
        for low, high in pairwise(band_bounds)
    ]
    sheet_ids = [
        F.pmod(F.xxhash64(band), F.lit(n_sheets)) + index * n_sheets
        for index, band in enumerate(bands)
    ]
    bucketed = distinct_fingerprints.select(
        value,
        F.bit_count(value).alias("ones"),
        F.explode(F.array(*sheet_ids)).alias("sheet"),
    )

    # A large cluster of near duplicates can skew a sheet. It then gets more tiles, whose pairs are spread over tasks.
    join_keys = ["sheet", "ones"]
    tile_counts = materialize_with_shuffle_cleanup(
        bucketed.groupBy(*join_keys).agg(
            F.ceil(F.count("*") / tile_size).alias("n_tiles")
        ),
        "tile-counts",
    )
    tile_key = F.struct(
        *join_keys, F.pmod(F.xxhash64(value), "n_tiles").alias("number")
    ).alias("tile")
    tiles = materialize_with_shuffle_cleanup(
        lookup_join(bucketed, tile_counts, join_keys)
        .groupBy(tile_key)
        .agg(F.collect_list(value).alias("values")),
        "tiles",
    )

    candidate_popcounts = F.explode(
        F.sequence("tile.ones", F.col("tile.ones") + radius)
    ).alias("ones")
    left_tiles = tiles.select(
        F.col("tile").alias("one"), "tile.sheet", candidate_popcounts
    )
    right_tiles = tiles.select(F.col("tile").alias("other"), "tile.sheet", "tile.ones")
    pairs = left_tiles.join(right_tiles.hint("merge"), join_keys).filter("one <= other")
    for side in ("one", "other"):
        pairs = pairs.join(tiles.toDF(side, f"{side}_values").hint("merge"), side)
    compare = partial(_compare_tiles, radius=radius)
    return pairs.select("one_values", "other_values").mapInArrow(
        compare, "a long, b long"
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Find the matches in each small batch of tile pairs and reduce them to at most one edge per fingerprint."""
    for batch in batches:
        for offset in range(0, len(batch), _TILE_PAIR_BATCH_SIZE):
            matches = []
            for pair in zip(*batch.slice(offset, _TILE_PAIR_BATCH_SIZE).columns):
                left, right = (tile.values.to_numpy().view(np.uint64) for tile in pair)
                rows, columns = np.divmod(
                    np.flatnonzero(np.bitwise_count(left[:, None] ^ right) <= radius),
                    len(right),
                )
                matches.append(np.stack([left[rows], right[columns]]))
            nodes, labels = local_components(*np.hstack(matches).view(np.int64))
            yield pa.record_batch(
                {"a": nodes[nodes != labels], "b": labels[nodes != labels]}
            )


def _simhash(words: Words, shingle_words: int) -> np.ndarray:
    n_words = words.counts()
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_indices = np.repeat(np.arange(len(n_words)), n_shingles)
    first_words = concat_ranges(words.text_offsets[:-1], n_shingles)
    starts = words.offsets[first_words]
    ends = (
        words.offsets[first_words + np.minimum(n_words, shingle_words)[text_indices]]
        - 1
    )

    data = words.data.tobytes()
    digest = xxhash.xxh64_intdigest
    bit_counts = np.zeros((len(n_words), 64), np.int64)
    for offset in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch_slice = slice(offset, offset + _SHINGLE_BATCH_SIZE)
        hashes = [
            digest(data[start:end], HASH_SEED)
            for start, end in zip(
                starts[batch_slice].tolist(), ends[batch_slice].tolist()
            )
        ]
        bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8)).reshape(-1, 64)
        text_starts = run_starts(text_indices[batch_slice])
        # Sum four 16-bit counters at once as a 64-bit integer; the batch is too small to overflow them.
        bit_counts[text_indices[batch_slice][text_starts]] += np.add.reduceat(
            bits.astype(np.uint16).view(np.uint64), text_starts
        ).view(np.uint16)
    return np.packbits(2 * bit_counts > n_shingles[:, None]).view(np.int64)
