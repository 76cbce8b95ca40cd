"""Line deduplication: keep boilerplate lines shared by many documents in only one of them.

Uses only built-in Spark functions. Lines are shuffled as 128-bit hashes with their positions, so the full texts
are shuffled at most once, for the join with the line positions to drop.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationmart.llm.documents import (
    IDENTITY_COLUMNS,
    wrap_documents,
    identity_columns,
    materialize_with_shuffle_cleanup,
    text_of,
    unwrap_documents,
)
from stationmart.operators.lookup import lookup_join
from stationmart.sources.scratch import release

_WHITE_SPACE = " \t\n\v\f\r"


def drop_common_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Remove common lines from `text`, and add `n_lines` (the original line count) and `n_dropped`.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A normalized line is common if it has
    at least `min_length` code points and occurs in at least `min_documents` documents. The largest `doc_id` that
    contains it keeps all of its occurrences; null ids keep it only if no other id contains it.

    A null or empty text counts as one empty line and is left unchanged. Duplicate rows count as one document.
    """
    lines = docs.select(
        "doc_id", *identity_columns(), _split_lines("text").alias("lines")
    )
    lines = lines.select(
        "doc_id",
        *IDENTITY_COLUMNS,
        F.posexplode_outer("lines").alias("position", "line")
    )
    lines = lines.withColumn("line", F.btrim("line", F.lit(_WHITE_SPACE))).filter(
        F.length("line") >= min_length
    )
    line_hashes = materialize_with_shuffle_cleanup(
        lines.withColumn("line", F.unhex(F.md5(_ascii_lower(F.col("line"))))),
        "line-hashes",
    )

    line_doc_pairs = line_hashes.select("line", "doc_id", "doc_hash").distinct()
    line_stats = line_doc_pairs.groupBy("line").agg(
        F.count("*").alias("n_documents"), F.max("doc_id").alias("keeper")
    )
    common_lines = materialize_with_shuffle_cleanup(
        line_stats.filter(F.col("n_documents") >= min_documents).drop("n_documents"),
        "common-lines",
    )
    duplicates = lookup_join(line_hashes, common_lines, ["line"]).filter(
        ~F.col("doc_id").eqNullSafe(F.col("keeper"))
    )
    drop_positions = materialize_with_shuffle_cleanup(
        duplicates.groupBy(*IDENTITY_COLUMNS).agg(
            F.collect_set("position").alias("dropped")
        ),
        "dropped-lines",
    )
    release(line_hashes, common_lines)

    rows = (
        wrap_documents(docs)
        .join(drop_positions, IDENTITY_COLUMNS, "left")
        .withColumn("lines", _split_lines("doc.text"))
    )
    keep_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(keep_positions, lambda position: F.get("lines", position)), "\n"
    )
    output_columns = {
        "text": F.when(F.col("dropped").isNull(), F.col("doc.text")).otherwise(
            cleaned_text
        ),
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long"),
    }
    return unwrap_documents(rows, output_columns)


def _split_lines(column: str) -> Column:
    return F.split(text_of(column), "\n")


def _ascii_lower(line: Column) -> Column:
    """Lowercase only A-Z. `lower` is much faster than `translate`, but would also change non-ASCII letters."""
    is_ascii = F.octet_length(line) == F.length(line)
    return F.when(is_ascii, F.lower(line)).otherwise(
        F.translate(line, ascii_uppercase, ascii_lowercase)
    )
