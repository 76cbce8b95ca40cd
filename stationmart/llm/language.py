"""Language identification with a byte-level CNN, trained on the corpus's own labelled documents."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationmart.llm.batches import iter_text_chunks, run_starts
from stationmart.llm.byte_cnn import ByteCNN, Windows, train
from stationmart.llm.documents import (
    wrap_documents,
    as_bytes,
    text_of,
    unwrap_documents,
)
from stationmart.operators.lookup import materialize_and_join

UNDETERMINED = "und"
EXCERPT_CHARS = 240
_LETTER = r"\p{L}"


class LanguageModel(NamedTuple):
    languages: list[str]
    network: ByteCNN | None


def fit_languages(
    docs: DataFrame, max_examples: int = 20_000, n_filters: int = 16, n_steps: int = 600
) -> LanguageModel:
    """Train on up to `max_examples` documents, using one excerpt each and roughly balancing the `lang` classes.

    Documents and excerpts are sampled by hash. Rows with a null `lang` or no letters are skipped, and identical
    texts are deduplicated. Returns an empty model if no rows remain. More languages need more filters and steps.
    """
    labelled = docs.select("doc_id", "lang", "text").filter(F.col("lang").isNotNull())
    language_counts = labelled.groupBy("lang").count()
    examples_per_language = max_examples / max(language_counts.count(), 1)
    is_sampled = F.pmod(F.xxhash64("doc_id", "text"), "count") < examples_per_language
    start = (
        F.pmod(
            F.xxhash64("text"),
            F.greatest(F.length("text") - EXCERPT_CHARS + 1, F.lit(1)),
        )
        + 1
    )
    excerpts = (
        materialize_and_join(labelled, language_counts, ["lang"])
        .filter(is_sampled & F.col("text").rlike(_LETTER))
        .select("lang", F.substring("text", start, EXCERPT_CHARS).alias("excerpt"))
        .distinct()
    )
    examples = (
        excerpts.orderBy(F.xxhash64("excerpt"), "lang").limit(max_examples).collect()
    )
    if not examples:
        return LanguageModel([], None)
    languages, labels = np.unique(
        [example.lang for example in examples], return_inverse=True
    )
    windows = Windows.cover([example.excerpt.encode() for example in examples])
    return LanguageModel(
        languages.tolist(),
        train(windows.data, labels[windows.text_of], n_filters, n_steps),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score`, its mean probability over the text's windows, weighted by byte length.

    Predictions use only the text. Null texts and texts without letters get `und` with score 0, as do all texts
    if the model is empty. Ties are broken alphabetically.
    """
    predictions = _with_prediction(docs, model)
    return unwrap_documents(
        predictions,
        {"lang_pred": F.col("guess.language"), "score": F.col("guess.score")},
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 1 / 3
) -> DataFrame:
    """Return the unmodified rows that are not `und` and score at least `min_score`. The default keeps bilingual texts.

    An empty model cannot score texts, so in that case every text that contains a letter is kept.
    """
    if not model.languages:
        return docs.filter(text_of().rlike(_LETTER))
    is_identified = (F.col("guess.language") != UNDETERMINED) & (
        F.col("guess.score") >= min_score
    )
    return unwrap_documents(_with_prediction(docs, model).filter(is_identified))


def _with_prediction(docs: DataFrame, model: LanguageModel) -> DataFrame:
    @F.arrow_udf("language string, score double")
    def classify(texts: pa.Array) -> pa.Array:
        probs = np.vstack(
            [
                _language_probabilities(model.network, chunk)
                for _, chunk in iter_text_chunks(texts)
            ]
        )
        top_languages = pa.array(model.languages).take(probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [top_languages, probs.max(axis=1)], ["language", "score"]
        )

    prediction = F.struct(
        F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score")
    )
    if model.languages:
        prediction = F.when(
            text_of("doc.text").rlike(_LETTER), classify(as_bytes("doc.text"))
        ).otherwise(prediction)
    return wrap_documents(docs).withColumn("guess", prediction)


def _language_probabilities(network: ByteCNN, texts: list[bytes]) -> np.ndarray:
    windows = Windows.cover(texts)
    totals = np.add.reduceat(
        network.predict(windows.data) * windows.lengths[:, None],
        run_starts(windows.text_of),
    )
    return totals / totals.sum(axis=1, keepdims=True)
