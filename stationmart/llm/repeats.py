"""Exact substring deduplication with a partitioned suffix array: keep only the first occurrence of a long passage.

A *window* is the first `min_bytes` of a suffix, and its *anchor* (minimizer) is the smallest hash of the n-grams
it contains. Equal windows have equal anchors, so the suffix array can be partitioned by anchor. Adjacent windows
usually share an anchor and are shuffled together as one *stretch* of text. Stretches with a unique anchor are
filtered out before that shuffle. Hashes are only used for partitioning: duplicates are found by sorting the bytes.

An anchor that is too frequent for one bucket is salted to limit skew. The first occurrences from each salted bucket
are then compared in another pass with longer n-grams, which separate the different contexts of a common phrase.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationmart.llm.batches import (
    iter_text_chunks,
    sliding_uint64_view,
    ngram_hashes,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    sliding_argmin,
)
from stationmart.llm.documents import (
    IDENTITY_COLUMNS,
    IDENTITY_SCHEMA,
    wrap_documents,
    as_bytes,
    identity_columns,
    materialize_with_shuffle_cleanup,
    unwrap_documents,
)
from stationmart.llm.suffix_sort import SHALLOW_BYTES, sort_suffixes
from stationmart.operators.lookup import lookup_join
from stationmart.sources.scratch import release

# Together with `bucket_stretches`, this bounds the number of suffixes per bucket.
MAX_STRETCH_WINDOWS = 128
_WINDOW_BATCH_SIZE = 1 << 16
_STRETCH_BATCH_SIZE = 1024
# A passage is a part of a document that still has to be searched; `base` is its byte offset in the text.
_PASSAGE_KEYS = [*IDENTITY_COLUMNS, "base"]
_STRETCH_SCHEMA = f"{IDENTITY_SCHEMA}, base long, anchor long, start long, n_windows long, periodic boolean"
_CLASSIFICATION_SCHEMA = f"{IDENTITY_SCHEMA}, start long, end long, undecided binary"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, bucket_stretches: int = 4096
) -> DataFrame:
    """Add `removed`, the maximal duplicate byte ranges (`start`, exclusive `end`), and `kept`, the remaining bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of `min_bytes` that also starts earlier, in the
    same document or in one with a smaller id. Substrings never span documents and are matched against the original
    input. `kept` is binary because a range can start or end inside a multi-byte character. `bucket_stretches` does
    not affect the result.

    Nothing is removed from null, empty or short texts. Duplicate rows do not count as earlier occurrences of each
    other, and null ids sort last.
    """
    if min_bytes <= SHALLOW_BYTES or bucket_stretches < 2:
        raise ValueError(
            f"min_bytes must be over {SHALLOW_BYTES}, and bucket_stretches at least 2"
        )
    passages = docs.select(
        *identity_columns(),
        F.lit(0).cast("long").alias("base"),
        as_bytes().alias("bytes"),
    )
    pass_results = []
    for gram_bytes in chain(
        [max(min_bytes // 3, 8), min_bytes * 4 // 5], repeat(min_bytes)
    ):
        pass_results.append(
            _classify_windows(passages, min_bytes, gram_bytes, bucket_stretches)
        )
        undecided = pass_results[-1].filter("undecided is not null")
        passages = undecided.select(
            *IDENTITY_COLUMNS,
            F.col("start").alias("base"),
            F.col("undecided").alias("bytes"),
        )
        if passages.isEmpty():
            break

    by_document = (
        reduce(DataFrame.unionByName, pass_results)
        .filter("undecided is null")
        .groupBy(*IDENTITY_COLUMNS)
    )
    bounds = by_document.agg(
        *(
            F.sort_array(F.collect_list(name)).alias(f"{name}s")
            for name in ("start", "end")
        )
    )
    spans = materialize_with_shuffle_cleanup(
        bounds.select(
            *IDENTITY_COLUMNS,
            _merge_intervals(F.col("starts"), F.col("ends")).alias("removed"),
        ),
        "repeats",
    )
    release(*pass_results)
    docs_with_spans = (
        wrap_documents(docs)
        .join(spans, IDENTITY_COLUMNS, "left")
        .withColumn("removed", F.coalesce("removed", F.array()))
    )
    kept_bytes = F.arrow_udf(_remove_spans, "binary")(as_bytes("doc.text"), "removed")
    return unwrap_documents(
        docs_with_spans, {"removed": F.col("removed"), "kept": kept_bytes}
    )


def _classify_windows(
    passages: DataFrame, min_bytes: int, gram_bytes: int, bucket_stretches: int
) -> DataFrame:
    """Run one deduplication pass. Return the duplicate ranges, plus the `undecided` ranges with their bytes."""
    find_stretches = partial(
        _find_stretches, min_bytes=min_bytes, gram_bytes=gram_bytes
    )
    stretches = materialize_with_shuffle_cleanup(
        passages.mapInArrow(find_stretches, _STRETCH_SCHEMA), "stretches"
    )
    anchor_counts = stretches.groupBy("anchor").agg(
        F.sum(1 + F.col("periodic").cast("int")).alias("uses")
    )
    n_salts = F.ceil(F.col("uses") / bucket_stretches).alias("n_salts")
    shared_anchors = materialize_with_shuffle_cleanup(
        anchor_counts.filter("uses > 1").select("anchor", n_salts), "shared-anchors"
    )
    # Hash `base` into the join key: Spark would prune it when constant, then reshuffle the deduplicated passages.
    passage_hash = F.xxhash64("doc_hash", "base").alias("passage")
    join_keys = ["doc_rank", "passage"]
    stretch_set = F.collect_set(
        F.struct("start", "n_windows", "anchor", "n_salts")
    ).alias("wanted")
    candidates = materialize_with_shuffle_cleanup(
        lookup_join(stretches, shared_anchors, ["anchor"])
        .groupBy("doc_rank", passage_hash)
        .agg(stretch_set),
        "shared-stretches",
    )
    release(stretches, shared_anchors)

    def extract_stretch(stretch: Column) -> Column:
        start = F.col("base") + stretch["start"]
        salt = F.pmod(F.xxhash64("passage", start), stretch["n_salts"])
        return F.struct(
            stretch["anchor"].bitwiseXOR(salt).alias("bucket"),
            (stretch["n_salts"] > 1).alias("salted"),
            start.alias("start"),
            F.substring(
                "bytes", stretch["start"] + 1, stretch["n_windows"] + min_bytes - 1
            ).alias("bytes"),
        )

    bucketed = (
        passages.select("*", passage_hash)
        .dropDuplicates(join_keys)
        .join(candidates, join_keys)
        .select(*IDENTITY_COLUMNS, F.inline(F.transform("wanted", extract_stretch)))
        .repartition("bucket")
        .sortWithinPartitions("bucket", *IDENTITY_COLUMNS, "start")
    )
    classified = materialize_with_shuffle_cleanup(
        bucketed.mapInArrow(
            partial(_sort_buckets, min_bytes=min_bytes), _CLASSIFICATION_SCHEMA
        ),
        "verdicts",
    )
    release(candidates)
    return classified


def _find_stretches(
    batches: Iterator[pa.RecordBatch], min_bytes: int, gram_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows that share an anchor. A `periodic` run repeats its anchor, so it may match itself."""
    gram_offsets = [*range(0, gram_bytes - 8, 8), gram_bytes - 8]
    for batch in batches:
        for first_row, texts in iter_text_chunks(batch["bytes"]):
            data = np.frombuffer(b"".join(texts), np.uint8)
            offsets = lengths_to_offsets(list(map(len, texts)))
            for chunk_start in range(0, len(data) - min_bytes + 1, _WINDOW_BATCH_SIZE):
                chunk = data[
                    chunk_start : chunk_start + _WINDOW_BATCH_SIZE + min_bytes - 1
                ]
                hashes = ngram_hashes(
                    sliding_uint64_view(chunk)[:-7].astype(np.uint64), gram_offsets
                )
                anchor_positions = sliding_argmin(hashes, min_bytes - gram_bytes + 1)
                anchors = hashes[anchor_positions].view(np.int64)
                rows, starts, ends = _runs_within_texts(
                    anchors, offsets - chunk_start, min_bytes
                )
                stretch_columns = {
                    "anchor": anchors[starts],
                    "start": starts + chunk_start - offsets[rows],
                    "n_windows": ends - starts,
                    "periodic": anchor_positions[starts] != anchor_positions[ends - 1],
                }
                yield pa.record_batch(
                    {name: batch[name].take(first_row + rows) for name in _PASSAGE_KEYS}
                    | stretch_columns
                )


def _runs_within_texts(
    anchors: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, start and end of each run of equal anchors, excluding windows that span texts."""
    starts = np.union1d(
        run_starts(anchors), offsets[(offsets > 0) & (offsets < len(anchors))]
    )
    n_parts = -(-np.diff(starts, append=len(anchors)) // MAX_STRETCH_WINDOWS)
    starts = np.repeat(starts, n_parts) + MAX_STRETCH_WINDOWS * concat_ranges(
        np.zeros_like(starts), n_parts
    )
    rows = offsets.searchsorted(starts, side="right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(anchors)), offsets[rows + 1] - min_bytes + 1
    )
    is_nonempty = starts < ends
    return rows[is_nonempty], starts[is_nonempty], ends[is_nonempty]


def _sort_buckets(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes in each bucket and yield the duplicate and undecided ranges.

    Stretches arrive in corpus order, so among equal windows the lowest position is the first occurrence.
    """
    for stretches in _rebatch_by_bucket(batches):
        texts = stretches["bytes"].to_pylist()
        data = b"".join(texts)
        offsets = lengths_to_offsets(list(map(len, texts)))
        n_windows = np.diff(offsets) - min_bytes + 1
        windows = concat_ranges(offsets[:-1], n_windows)
        window_rows = np.repeat(np.arange(len(texts)), n_windows)
        buckets = np.unique(stretches["bucket"].to_numpy(), return_inverse=True)[1]
        suffixes, group_starts = sort_suffixes(
            np.frombuffer(data, np.uint8), windows, buckets[window_rows], min_bytes
        )
        is_first = np.zeros(len(data), bool)
        is_first[np.minimum.reduceat(suffixes, group_starts)] = True

        run_offsets = run_starts(window_rows, is_first[windows])
        lengths = np.diff(run_offsets, append=len(windows)) + min_bytes - 1
        should_emit = (
            ~is_first[windows[run_offsets]]
            | stretches["salted"].to_numpy(zero_copy_only=False)[
                window_rows[run_offsets]
            ]
        )
        rows, positions, lengths = (
            window_rows[run_offsets[should_emit]],
            windows[run_offsets[should_emit]],
            lengths[should_emit],
        )
        starts = stretches["start"].to_numpy()[rows] + positions - offsets[rows]
        undecided = [None] * len(rows)
        for index in np.flatnonzero(is_first[positions]):
            undecided[index] = data[
                positions[index] : positions[index] + lengths[index]
            ]
        range_columns = {
            "start": starts,
            "end": starts + lengths,
            "undecided": pa.array(undecided, pa.binary()),
        }
        yield pa.record_batch(
            {name: stretches[name].take(rows) for name in IDENTITY_COLUMNS}
            | range_columns
        )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup a stream sorted by `bucket` into small batches without splitting any bucket."""
    buffered = None
    for batch in batches:
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        bucket_starts = run_starts(buffered["bucket"].to_numpy())
        split_points = bucket_starts[
            run_starts(bucket_starts // _STRETCH_BATCH_SIZE)
        ].tolist() or [0]
        yield from (buffered[start:stop] for start, stop in pairwise(split_points))
        buffered = buffered[split_points[-1] :]
    if buffered:
        yield buffered


def _merge_intervals(starts: Column, ends: Column) -> Column:
    """Merge adjacent or overlapping intervals, given their independently sorted starts and ends."""
    merged_starts = F.filter(
        starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
    )
    return F.zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def _remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    def strip_spans(text: bytes, spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(span[field] for span in spans for field in ("start", "end")),
            len(text),
        ]
        return b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    return pa.array(
        (
            strip_spans(text.as_py(), spans.as_py())
            for text, spans in zip(texts, removed)
        ),
        pa.binary(),
    )
