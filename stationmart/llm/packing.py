"""Pack tokenized pieces into as few training sequences as possible, without splitting them further.

Pieces of equal length are interchangeable, so a single corpus-wide plan is built from the length histogram.
Pieces are then ranked within each length, and the rank determines each piece's slot in the plan.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationmart.llm.documents import materialize_with_shuffle_cleanup, unwrap_documents
from stationmart.llm.packing_plan import Bins, plan_bins
from stationmart.operators.ordering import OrderedBlocks

_PLACEMENT_COLUMNS = [
    "length",
    "first_rank",
    "last_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def pack_pieces(pieces: DataFrame, max_tokens: int, n_groups: int = 128) -> DataFrame:
    """Add each piece's `sequence_id` (consecutive from 0) and its `offset` in that sequence.

    Each row is a separate piece regardless of its other columns, and empty input gives empty output. Raises
    ValueError if a `length` is null or outside [1, `max_tokens`]. More groups reduce rounding but slow down planning.
    """
    rows = pieces.select(F.struct("*").alias("doc"), F.col("length").cast("long"))
    # Cast the row to a string before hashing, since Spark cannot hash map columns.
    rows = materialize_with_shuffle_cleanup(
        rows.withColumn("tie_break", F.xxhash64(F.col("doc").cast("string"))), "pieces"
    )
    valid_length = F.when(F.col("length").between(1, max_tokens), F.col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {max_tokens}"
        )

    # Safe to broadcast: the plan has only a few rows for each length up to `max_tokens`.
    placements = pieces.sparkSession.createDataFrame(
        _build_placement_table(plan_bins(histogram, max_tokens, n_groups))
    )
    blocks = OrderedBlocks.cut(
        rows, ["length", "tie_break"], n_rows=sum(histogram.values())
    )
    ranked = blocks.with_running_sum("rank", F.lit(1), within=["length"]).rows
    assigned = ranked.join(F.broadcast(placements), "length").filter(
        "rank between first_rank and last_rank"
    )
    output_columns = {
        "sequence_id": F.expr("first_sequence + (rank - first_rank) div per_sequence"),
        "offset": F.expr("first_offset + (rank - first_rank) % per_sequence * length"),
    }
    return unwrap_documents(assigned, output_columns)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per `sequence_id`, with its pieces' concatenated `ids`, `doc_ids` and `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(
        pieces["ids"], F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return packed.groupBy("sequence_id").agg(
        ids.alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _build_placement_table(plan: list[Bins]) -> pa.Table:
    """Build one row per run of equal-length pieces in the plan, with its rank range, first sequence and offset."""
    rows, n_placed, sequence_id = [], Counter(), 0
    for bins in plan:
        offset = 0
        for length, n_items in bins.content:
            first_rank = n_placed[length] + 1
            n_placed[length] += n_items * bins.count
            rows.append(
                dict(
                    zip(
                        _PLACEMENT_COLUMNS,
                        (
                            length,
                            first_rank,
                            n_placed[length],
                            n_items,
                            sequence_id,
                            offset,
                        ),
                    )
                )
            )
            offset += length * n_items
        sequence_id += bins.count
    return pa.Table.from_pylist(
        rows, pa.schema(dict.fromkeys(_PLACEMENT_COLUMNS, pa.int64()))
    )
