"""Named jobs: each applies one operator to a full table in a data directory and returns a summary of the result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationmart.llm import (
    credentials,
    decontamination,
    language,
    lines,
    neighbors,
    packing,
    repeats,
    sharding,
    simhash,
    tokens,
    toxicity,
)
from stationmart.llm.documents import as_bytes, text_of

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1

# DuckDB reference implementations of two jobs, for validating results on small datasets with unique ids.
COMMON_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER same >= 3 AND doc_id < max(doc_id) OVER same AS lost
    FROM keyed
    WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (lost) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT lost), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM texts WHERE doc_id IS NULL AND len(words) > 0
), windows AS (
    SELECT doc_id, item_id, width, unnest(list_transform(range(1, len(words) - width + 2),
        lambda start: {'start': start, 'passage': array_to_string(words[start : start + width - 1], ' ')}),
        recursive := true)
    FROM texts JOIN widths ON doc_id IS NOT NULL OR width = least(len(words), 13)
), hits AS (
    SELECT d.doc_id, i.item_id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS word
    FROM windows d JOIN windows i ON d.passage = i.passage AND i.doc_id IS NULL
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id, n_words
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of roughly equal byte size, keeping identical texts together."""
    columns = ["doc_id", F.crc32(as_bytes()).alias("text_crc32")]
    sharded = sharding.shard_documents(
        _read_document_texts(spark, data_dir), 8, columns
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated 100-byte substrings, keeping the first occurrence, and report removals per document."""
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return repeats.remove_repeats(
        _read_document_texts(spark, data_dir), min_bytes=100
    ).select(
        "doc_id",
        F.octet_length(text_of()).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one fifth of the labels from training."""
    docs = _read_document_texts(spark, data_dir)
    is_held_out = _in_fold(0, of=5)
    model = toxicity.fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by at least three documents, keeping them in the last, and report removals."""
    cleaned = lines.drop_common_lines(
        _read_document_texts(spark, data_dir), min_documents=3, min_length=20
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(as_bytes(), 256).alias("kept_sha256")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 13-grams, and which items match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return decontamination.find_contamination(
        _read_document_texts(spark, data_dir), benchmark, window=13, max_percent=5
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokenized documents into 4,096-token sequences and return each piece's position."""
    return sequence_layout(_read_document_texts(spark, data_dir))


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Return the packing layout for `docs`. Each piece's token ids are replaced by a checksum to avoid shuffling them."""
    pieces = tokens.tokenize_pieces(
        docs, tokens.vocabulary_path(VOCABULARY), SEQUENCE_TOKENS, END_ID
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    model = language.fit_languages(docs.filter(~is_held_out))
    predictions = language.identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def leaked_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's strong matches by kind, and list their spans along with those of linked weak matches.

    A strong match spans the full pattern match, so the span of an assignment starts at the variable name.
    """
    kinds, strong_kinds = (
        [rule.kind for rule in rules]
        for rules in (credentials.RULES, credentials.STRONG_RULES)
    )

    def to_span(finding: Column) -> Column:
        start = F.when(
            finding["kind"].isin(strong_kinds), finding["match_start"]
        ).otherwise(finding["start"])
        rule_index = F.array_position(F.lit(kinds), finding["kind"]).alias("rule")
        return F.struct(
            start.alias("start"),
            rule_index,
            finding["kind"].alias("kind"),
            finding["end"].alias("end"),
        )

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    scanned = credentials.find_secrets(_read_document_texts(spark, data_dir))
    return scanned.withColumn(
        "found", F.sort_array(F.transform("findings", to_span))
    ).select(
        "doc_id",
        *(
            _array_size(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten approximate nearest neighbors of each vector whose id is a multiple of 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    index = neighbors.build_index(embeddings)
    queries = embeddings.filter("vec_id % 100 = 0")
    return neighbors.search(
        index, queries, k=10, depth=neighbors.depth_for_recall(index, k=10)
    ).drop("cell")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 3-word-shingle SimHash and its connected component's smallest id (Hamming radius 2)."""
    groups = simhash.find_near_duplicates(
        _read_document_texts(spark, data_dir), shingle_words=3, radius=2
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a row belongs to `fold`, based on the CRC32 of its id. Rows with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def _array_size(array: Column | str) -> Column:
    return F.size(array).cast("long")
