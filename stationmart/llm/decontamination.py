"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Documents and benchmark items are fingerprinted by the minimum k-gram hash in each sliding window. Texts that share
a long enough span select the same k-gram from it, so the fingerprint join has no false negatives. Each fingerprint
includes its context words, which are used to verify and extend matches. The corpus is scanned once and never shuffled.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationmart.llm import batches
from stationmart.llm.batches import (
    Words,
    iter_text_chunks,
    lengths_to_offsets,
    concat_ranges,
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
from stationmart.operators.lookup import lookup_join

# A word is a run of ASCII alphanumeric (case-insensitive) and non-ASCII characters.
_TRANSLATION_TABLE = batches.build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
# Cap the bitmap filter at 16 MB. A denser bitmap passes more false positives to the join but never drops a match.
MAX_BITMAP_INDEX_BITS = 27
_FINGERPRINT_SCHEMA = (
    "fingerprint long, position long, before array<binary>, onward array<binary>"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, max_percent: int = 5
) -> DataFrame:
    """Find document spans that overlap the items (`item_id`, `text`) in `benchmark`.

    A word is a hit if it is part of a span matching `window` consecutive words of an item, or all of a shorter item.
    Returns one row per input row, without the text: `doc_id`, the identity columns, `n_words`, `n_hit`, `hit_spans`
    (word ranges with an exclusive `end`), sorted `item_ids` and `contaminated`. A document is contaminated if it has
    at least one hit and hits make up at least `max_percent` percent of its words.

    Null and empty texts have no words in either input. Duplicate items count once. Items with a null ID produce
    hits but are omitted from `item_ids`. Duplicate documents get the same result. Other columns are ignored.
    """
    item_schema = f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, needed long, {_FINGERPRINT_SCHEMA}"
    items = benchmark.select("item_id", as_bytes().alias("bytes"))
    item_fingerprints = materialize_with_shuffle_cleanup(
        items.mapInArrow(partial(_winnow_items, window=window), item_schema).distinct(),
        "items",
    )
    guarantees = {
        _guarantee_threshold(row.needed, window)
        for row in item_fingerprints.select("needed").distinct().collect()
    }
    bitmap_broadcast = docs.sparkSession.sparkContext.broadcast(
        _build_bitmap_filter(item_fingerprints)
    )

    winnow = partial(
        _winnow_documents,
        guarantees=sorted(guarantees),
        window=window,
        sieve=bitmap_broadcast,
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), *identity_columns(), as_bytes().alias("bytes")
    )
    schema = f"doc_id long, {IDENTITY_SCHEMA}, n_words long, prints array<struct<{_FINGERPRINT_SCHEMA}>>"
    fingerprinted_docs = materialize_with_shuffle_cleanup(
        texts.mapInArrow(winnow, schema), "fingerprints"
    )

    hits = _extend_hits(
        fingerprinted_docs.select(*IDENTITY_COLUMNS, F.inline("prints")),
        item_fingerprints,
    )
    hits_by_doc = hits.groupBy(*IDENTITY_COLUMNS).agg(
        F.collect_set(F.struct("start", "end")).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    hit_positions = F.flatten(
        F.transform("spans", lambda span: F.sequence(span["start"], span["end"] - 1))
    )
    hits_by_doc = hits_by_doc.select(
        *IDENTITY_COLUMNS,
        "item_ids",
        F.sort_array(F.array_distinct(hit_positions)).alias("hit"),
    )
    n_hit = F.coalesce(F.array_size("hit"), F.lit(0)).cast("long")
    return fingerprinted_docs.join(hits_by_doc, IDENTITY_COLUMNS, "left").select(
        "doc_id",
        *IDENTITY_COLUMNS,
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce(_as_spans(F.col("hit")), F.array()).alias("hit_spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= max_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, max_percent: int = 5
) -> DataFrame:
    """Drop the documents flagged by `find_contamination` and return the remaining rows unchanged."""
    results = find_contamination(docs, benchmark, window, max_percent)
    contaminated = materialize_with_shuffle_cleanup(
        results.filter("contaminated").select(*IDENTITY_COLUMNS).distinct(),
        "contaminated",
    )
    return unwrap_documents(
        wrap_documents(docs).join(contaminated, IDENTITY_COLUMNS, "left_anti")
    )


def _extend_hits(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    """Join on fingerprint, extend each hit in both directions while words match, and filter by minimum span length."""

    def common_prefix_length(doc_words: Column, item_words: Column) -> Column:
        is_equal = F.zip_with(
            doc_words, item_words, lambda left, right: left.eqNullSafe(right)
        )
        return F.array_position(F.array_append(is_equal, False), False) - 1

    item_lookup = item_fingerprints.withColumnsRenamed(
        {"before": "item_before", "onward": "item_onward"}
    ).drop("position")
    span_columns = {
        "start": F.col("position")
        - common_prefix_length(F.reverse("before"), F.reverse("item_before")),
        "end": F.col("position")
        + common_prefix_length(F.col("onward"), F.col("item_onward")),
    }
    return (
        lookup_join(doc_fingerprints, item_lookup, ["fingerprint"])
        .withColumns(span_columns)
        .filter("`end` - start >= needed")
    )


def _as_spans(positions: Column) -> Column:
    starts = F.filter(
        positions, lambda position, i: ~F.get(positions, i - 1).eqNullSafe(position - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda position, i: ~F.get(positions, i + 1).eqNullSafe(position + 1)
    )
    return F.zip_with(
        starts,
        inclusive_ends,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )


def _build_bitmap_filter(item_fingerprints: DataFrame) -> np.ndarray:
    """Build a bitmap indexed by the low bits of the item fingerprints, to prune most of the corpus before the join."""
    n_bits = min(item_fingerprints.count().bit_length() + 12, MAX_BITMAP_INDEX_BITS)
    bit_index = F.col("fingerprint").bitwiseAND((1 << n_bits) - 1)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    blocks = (
        item_fingerprints.groupBy(F.shiftright(bit_index, 6).alias("cell"))
        .agg(F.bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(1 << (n_bits - 6), np.int64)
    bitmap[blocks["cell"].to_numpy()] = blocks["bits"].to_numpy()
    return bitmap


def _guarantee_threshold(min_length: int, window: int) -> int:
    """Return the winnowing threshold. Short items round down to a power of two, as each threshold costs a winnowing pass."""
    return window if min_length == window else 1 << (min_length.bit_length() - 1)


def _winnow_items(
    items: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in items:
        for first_row, texts in iter_text_chunks(batch["bytes"]):
            words = Words.split(texts, _TRANSLATION_TABLE)
            hashes = _word_hashes(words)
            min_lengths = np.minimum(words.counts(), window)
            for length in np.unique(min_lengths[min_lengths > 0]).tolist():
                kgrams = _winnow(words, hashes, _guarantee_threshold(length, window))
                kgrams = kgrams[:, min_lengths[kgrams[0]] == length]
                item_columns = {
                    "item_id": batch["item_id"].take(first_row + kgrams[0]),
                    "needed": min_lengths[kgrams[0]],
                }
                # Item positions are unused. Zero them so repeated fingerprints in a periodic item can be deduplicated.
                yield pa.record_batch(
                    item_columns
                    | _fingerprints_with_context(words, kgrams, window)
                    | {"position": 0 * kgrams[1]}
                )


def _winnow_documents(
    docs: Iterator[pa.RecordBatch],
    guarantees: Sequence[int],
    window: int,
    sieve: Broadcast,
) -> Iterator[pa.RecordBatch]:
    bitmap = sieve.value
    for batch in docs:
        for first_row, texts in iter_text_chunks(batch["bytes"]):
            words = Words.split(texts, _TRANSLATION_TABLE)
            hashes = _word_hashes(words)
            kgrams = np.hstack(
                [
                    np.zeros((3, 0), np.int64),
                    *(_winnow(words, hashes, threshold) for threshold in guarantees),
                ]
            )
            kgrams = kgrams[
                :,
                (bitmap[(kgrams[2] >> 6) & (len(bitmap) - 1)] >> (kgrams[2] & 63)) & 1
                == 1,
            ]
            kgrams = kgrams[:, np.argsort(kgrams[0], kind="stable")]
            fingerprints = pa.record_batch(
                _fingerprints_with_context(words, kgrams, window)
            ).to_struct_array()
            fingerprints_by_doc = pa.ListArray.from_arrays(
                kgrams[0].searchsorted(np.arange(len(texts) + 1)), fingerprints
            )
            rows = batch.slice(first_row, len(texts)).drop_columns("bytes")
            yield rows.append_column("n_words", pa.array(words.counts())).append_column(
                "prints", fingerprints_by_doc
            )


def _word_hashes(words: Words) -> np.ndarray:
    """Hash only each word's length and first and last eight bytes, for speed. False positives are filtered out later."""
    starts = words.offsets[:-1]
    lengths = np.diff(words.offsets) - 1
    uint64_view = batches.sliding_uint64_view(words.data)
    excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    prefix = uint64_view[starts] >> excess_bits
    suffix = uint64_view[starts + np.maximum(lengths - 8, 0)] >> excess_bits
    return batches.mix_bits(prefix + lengths.astype(np.uint64)) + suffix


def _winnow(words: Words, word_hashes: np.ndarray, threshold: int) -> np.ndarray:
    """Select the minimum-hash k-gram per window of `threshold` words, as three rows: text index, word index and hash."""
    k = threshold // 2 + 1
    hashes = batches.ngram_hashes(word_hashes, range(k))
    window_starts = concat_ranges(
        words.text_offsets[:-1], np.maximum(words.counts() - threshold + 1, 0)
    )
    positions = batches.sliding_argmin(hashes, threshold - k + 1)[window_starts]
    positions = positions[batches.run_starts(positions)]
    text_indices = np.repeat(
        np.arange(len(words.counts())),
        np.diff(positions.searchsorted(words.text_offsets)),
    )
    return np.stack(
        [text_indices, positions, batches.mix_bits(hashes[positions]).view(np.int64)]
    )


def _fingerprints_with_context(words: Words, kgrams: np.ndarray, window: int) -> dict:
    """Build the fingerprint columns, with enough context words to cover every window that contains each k-gram."""

    def slice_words(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        values = (
            words.to_arrow()
            .take(concat_ranges(starts, ends - starts))
            .cast(pa.binary())
        )
        return pa.ListArray.from_arrays(lengths_to_offsets(ends - starts), values)

    text_indices, positions, fingerprints = kgrams
    text_starts = words.text_offsets[text_indices]
    text_ends = words.text_offsets[text_indices + 1]
    return {
        "fingerprint": fingerprints,
        "position": positions - text_starts,
        "before": slice_words(
            np.maximum(positions - window // 2, text_starts), positions
        ),
        "onward": slice_words(positions, np.minimum(positions + window, text_ends)),
    }
