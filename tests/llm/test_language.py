import numpy as np
from pyspark.sql import functions as F

from stationmart.llm import byte_cnn, queries
from stationmart.llm.language import (
    fit_languages,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.support import (
    make_corpus,
    to_row_multiset,
    generate_text,
    with_conflicting_columns,
)

# Syllables for two synthetic languages that share the same alphabet.
SYLLABLES = {"aa": "ka ri to su ne", "bb": "ki ro tu se na"}


def make_labelled_documents(spark, n_docs):
    docs = make_corpus(
        spark,
        [
            (n, generate_text(n, 60, SYLLABLES["aa" if n % 4 else "bb"]))
            for n in range(n_docs)
        ]
        + [(None, None)],
    )
    return docs.withColumn(
        "lang",
        F.when(F.col("doc_id") % 4 == 0, "bb").when(F.col("doc_id") % 4 < 3, "aa"),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    filters = [rng.normal(size=(width, 256, 2)) for width in byte_cnn.WIDTHS]
    network = byte_cnn.ByteCNN(
        filters, rng.normal(0, 0.2, size=(6, 3)), rng.normal(size=3)
    )
    windows = rng.integers(256, size=(5, byte_cnn.WINDOW), dtype=np.uint8)
    labels = np.array([0, 1, 2, 1, 0])

    def compute_loss():
        return -np.log(network.predict(windows)[np.arange(5), labels]).mean()

    for parameter, gradient in zip(
        [*filters, network.dense, network.bias], network.gradients(windows, labels)
    ):
        loss_before = compute_loss()
        step = 1e-7 * rng.normal(size=parameter.shape)
        parameter += step
        assert np.isclose(
            compute_loss() - loss_before, (gradient * step).sum(), rtol=1e-3, atol=0
        )


def test_windows_cover_every_byte_ngram_up_to_filter_width():
    texts = [bytes(range(100, 100 + length)) for length in range(150)]
    windows = byte_cnn.Windows.cover(texts)
    for index, text in enumerate(texts):
        text_windows = [
            bytes(window) for window in windows.data[windows.text_of == index]
        ]
        assert text_windows and all(
            any(text[start : start + 5] in window for window in text_windows)
            for start in range(len(text))
        )


def test_classifies_full_text_and_marks_texts_without_letters_undetermined(spark):
    model = fit_languages(
        with_conflicting_columns(make_labelled_documents(spark, 200)),
        max_examples=80,
        n_steps=150,
    )
    mostly_bb_text = (
        generate_text(1, 2_000, SYLLABLES["aa"])
        + " "
        + generate_text(2, 100_000, SYLLABLES["bb"])
    )
    aa_text = generate_text(777, 8, SYLLABLES["aa"])
    rows = [
        (1, mostly_bb_text),
        (2, aa_text),
        (2, aa_text),
        (None, aa_text.upper()),
        (3, None),
        (4, ""),
        (5, "12 + ½ ²!"),
    ]
    docs = with_conflicting_columns(make_corpus(spark, rows)).withColumn(
        "lang", F.lit("bb")
    )

    actual = to_row_multiset(
        identify_languages(docs, model), "doc_id", "lang_pred", F.round("score", 1)
    )
    assert actual == to_row_multiset(
        [
            (1, "bb", 1),
            *((n, "aa", 1) for n in (2, 2, None)),
            *((n, "und", 0) for n in (3, 4, 5)),
        ]
    )
    filtered_df = filter_by_language_score(docs, model)
    assert (filtered_df.columns, to_row_multiset(filtered_df, "doc_id", "text")) == (
        docs.columns,
        to_row_multiset(rows[:4]),
    )
    assert identify_languages(make_corpus(spark, []), model).collect() == []


def test_predicts_undetermined_without_training_labels(spark):
    model = fit_languages(make_labelled_documents(spark, 0))
    assert to_row_multiset(
        identify_languages(make_corpus(spark, [(1, "kari")]), model),
        "lang_pred",
        "score",
    ) == {("und", 0): 1}


def test_filter_on_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = make_corpus(spark, [(1, "kari"), (2, "12"), (3, None)]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    assert to_row_multiset(
        filter_by_language_score(docs, fit_languages(docs)), "doc_id"
    ) == {(1,): 1}


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    predictions_df = queries.document_languages(spark, data_dir).join(docs, "doc_id")
    assert (
        predictions_df.filter("held_out")
        .agg(F.avg(F.expr("int(lang_pred = lang)")))
        .first()[0]
        >= 0.97
    )
