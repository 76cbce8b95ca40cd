"""Toxicity scoring with a weighted finite-state grammar that scores clauses rather than isolated words.

"You are an idiot" scores high, while "you are not an idiot" and "they called me an idiot" do not. Labelled
documents extend the insult lexicon, in any language, and calibrate the mapping from clause scores to a probability.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationmart.llm import grammar
from stationmart.llm.batches import Words, iter_text_chunks, build_translation_table
from stationmart.llm.documents import (
    wrap_documents,
    as_valid_utf8,
    materialize_with_shuffle_cleanup,
    unwrap_documents,
)
from stationmart.llm.lexicon import (
    SEED_LEXICON,
    STEM_LENGTHS,
    Lexicon,
    learn_insult_lexicon,
)
from stationmart.sources.scratch import release

# Without labels, one plain insult or targeted threat is just enough to be toxic. Fitting regularizes towards these.
PRIOR_WEIGHTS = (-4.0, 3.0, 2.0, 0.0)
_CLAUSE_DELIMITERS = b".!?;\n"
_TO_FULL_STOPS = bytes.maketrans(_CLAUSE_DELIMITERS, b"." * len(_CLAUSE_DELIMITERS))
_TRANSLATION_TABLE = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum() and byte not in b'."')
)
_MATCH_SCHEMA = "n_words long, clauses array<struct<clause: string, score: double>>"


class ToxicityModel(NamedTuple):
    lexicon: Lexicon = SEED_LEXICON
    weights: Sequence[float] = PRIOR_WEIGHTS


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> ToxicityModel:
    """Fit a model on the documents for a hash-based sample of at most `max_examples` `labels` (`doc_id`, `toxic`).

    Labels containing a null are dropped, and a document with conflicting labels counts as toxic. Unless both
    classes are present, returns the default model, which uses only the seed lexicon.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = materialize_with_shuffle_cleanup(
        examples.select(as_valid_utf8().alias("text"), "toxic").distinct(), "examples"
    )
    model = ToxicityModel()
    if examples.select("toxic").distinct().count() == 2:
        lexicon = learn_insult_lexicon(examples) | SEED_LEXICON
        matched = examples.select(
            "toxic", _match_lexicon(F.col("text"), lexicon).alias("found")
        )
        training_data = np.array(
            sorted(matched.select("toxic", *_features(F.col("found"))).collect())
        )
        model = ToxicityModel(
            lexicon, _fit_logistic(training_data[:, 1:], training_data[:, 0])
        )
    release(examples)
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, and the matched `clauses`, lowercased and individually scored.

    Only the text is read. A null or empty text has no clauses and scores the same as any text without a match.
    """
    matched = wrap_documents(docs).withColumn(
        "found", _match_lexicon(as_valid_utf8("doc.text"), model.lexicon)
    )
    logit = sum(
        weight * feature
        for weight, feature in zip(model.weights, _features(F.col("found")))
    )
    return unwrap_documents(
        matched, {"score": 1 / (1 + F.exp(-logit)), "clauses": F.col("found.clauses")}
    )


def _features(matches: Column) -> list[Column]:
    """Return the features: intercept, capped maximum clause score, log total score and log score density."""
    scores = matches["clauses"]["score"]
    max_score = F.least(F.coalesce(F.array_max(scores), F.lit(0.0)), F.lit(2.0))
    total_score = F.aggregate(scores, F.lit(0.0), lambda acc, score: acc + score)
    return [
        F.lit(1.0),
        max_score,
        F.log1p(total_score),
        F.log1p(100 * total_score / (matches["n_words"] + 100)),
    ]


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit a logistic regression by Newton's method from zero, with a unit L2 penalty towards the prior weights."""
    weights = np.zeros(len(PRIOR_WEIGHTS))
    step = np.inf
    while np.abs(step).max() > 1e-8:
        predicted = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (features.T * predicted * (1 - predicted)) @ features + np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, features.T @ (labels - predicted) + PRIOR_WEIGHTS - weights
        )
        # A step that changes no logit by more than 1 always reduces the loss, which guarantees convergence.
        weights += step / max(np.abs(features @ step).max(), 1)
    return weights.tolist()


def _match_lexicon(text: Column, lexicon: Lexicon) -> Column:
    transducer = grammar.build_abuse_grammar()

    @F.arrow_udf(_MATCH_SCHEMA)
    def match_clauses(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_match_clauses(words, lexicon, transducer) for words in _tokenize(texts)]
        )

    return match_clauses(text)


def _tokenize(texts: pa.Array) -> Iterator[Words]:
    """Split texts into lowercase words and quotation marks, with a period ending each clause and each text."""
    for first_row, chunk in iter_text_chunks(texts):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts.slice(first_row, len(chunk))), '["“”„«»]', ' " '
        )
        normalized = (
            pc.replace_substring_regex(normalized, r"[^\x00-\x7f\pL\pM\pN]", " ")
            .cast(pa.large_binary())
            .to_pylist()
        )
        yield Words.split(
            [
                text.translate(_TO_FULL_STOPS).replace(b".", b" . ") + b" ."
                for text in normalized
            ],
            _TRANSLATION_TABLE,
        )


def _match_clauses(
    words: Words, lexicon: Lexicon, transducer: grammar.Transducer
) -> pa.StructArray:
    symbols, weights = _classify_words(words, lexicon)
    clause_ends = np.flatnonzero(words.data[words.offsets[:-1]] == ord("."))
    # Every pattern ends in one of these two classes, so all other clauses score 0 and can skip the transducer.
    candidates = np.unique(
        clause_ends.searchsorted(
            np.flatnonzero(np.isin(symbols, [grammar.INSULT, grammar.VIOLENCE]))
        )
    )
    starts, ends = np.append(0, clause_ends + 1)[candidates], clause_ends[candidates]
    scores = transducer.score(symbols, weights, starts, ends)
    starts, ends, scores = starts[scores > 0], ends[scores > 0], scores[scores > 0]

    clause_texts = [
        words.data[start : end - 1].tobytes()
        for start, end in zip(words.offsets[starts], words.offsets[ends])
    ]
    clauses = pa.StructArray.from_arrays(
        [pa.array(clause_texts, pa.string()), scores], ["clause", "score"]
    )
    n_words = words.counts() - np.diff(clause_ends.searchsorted(words.text_offsets))
    clauses_by_text = pa.ListArray.from_arrays(
        starts.searchsorted(words.text_offsets), clauses
    )
    return pa.StructArray.from_arrays(
        [n_words, clauses_by_text], ["n_words", "clauses"]
    )


def _classify_words(words: Words, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's class and weight from the highest-weighted lexicon entry for the word or its stems."""
    encoded = words.to_arrow().dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.string())
    terms = pa.array(lexicon, pa.string())
    symbols, weights = map(np.array, zip(*lexicon.values(), (grammar.OTHER, 0.0)))
    best_entries = np.full(len(distinct_words), -1)
    prefixes = pc.utf8_slice_codeunits(distinct_words, 0, -2)
    for forms in [
        distinct_words,
        *(pc.utf8_slice_codeunits(prefixes, 0, length) for length in STEM_LENGTHS),
    ]:
        entries = pc.index_in(forms, terms).fill_null(-1).to_numpy()
        best_entries = np.where(
            weights[entries] > weights[best_entries], entries, best_entries
        )
    entries = best_entries[encoded.indices.to_numpy()]
    return symbols[entries], weights[entries]
