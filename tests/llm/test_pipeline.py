import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from stationmart.sources.scratch import materialize
from tests.llm.support import (
    make_corpus,
    to_row_multiset,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

FOOTER = "This made-up footer is on many pages."
BENCHMARK_TEXT = generate_text(500, 30)


def make_documents(spark, rows):
    lang = F.when(F.col("doc_id") % 7 != 0, "aa")
    return make_corpus(spark, rows).withColumns(
        {"lang": lang, "n_chars": F.length("text").cast("long")}
    )


def write_benchmark(data_dir):
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_TEXT]}),
        data_dir / "benchmark.parquet",
    )


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean = [(n, generate_text(n, 80)) for n in range(20)]
    boilerplate = [
        (-2, FOOTER),
        (20, FOOTER),
        (21, f"{generate_text(21, 80)}\n{FOOTER}"),
        (22, f"{generate_text(22, 80)}\n{FOOTER}"),
    ]
    near_duplicates = [
        (30, generate_text(30, 3000)),
        (31, generate_text(30, 3000) + " more"),
    ]
    contaminated = [(40, f"{generate_text(40, 50)} {BENCHMARK_TEXT}")]
    write_benchmark(tmp_path)
    docs = with_conflicting_columns(
        make_documents(
            spark,
            clean
            + boilerplate
            + near_duplicates
            + contaminated
            + edge_case_documents(),
        )
    )

    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, str(tmp_path)), name)
        assert output_df.dtypes == docs.dtypes
        dropped_by_stage[name], docs = (
            to_row_multiset(docs, "doc_id") - to_row_multiset(output_df, "doc_id"),
            output_df,
        )
    assert dropped_by_stage == {
        "language_id": to_row_multiset([(900,), (901,), (902,), (None,)]),
        "line_dedup": to_row_multiset([]),
        "near_dedup": to_row_multiset([(20,), (31,), (903,), (904,), (None,)]),
        "decontamination": to_row_multiset([(40,)]),
    }
    rewritten = to_row_multiset(docs.where("doc_id in (21, 22)"), "text", "n_chars")
    assert rewritten == to_row_multiset(
        (text, len(text)) for text in (generate_text(21, 80), boilerplate[-1][1])
    )
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert to_row_multiset(packed.where("piece = 0"), "doc_id") == to_row_multiset(
        docs, "doc_id"
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_benchmark(tmp_path)
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_packs_most_documents_of_a_typical_corpus(spark, data_root):
    packed = corpus_pipeline.run(spark, str(data_root / "sf0.001")).toPandas()
    assert 160 <= packed.doc_id.nunique() < 200
    assert packed.groupby("sequence_id").length.sum().max() <= 4096
