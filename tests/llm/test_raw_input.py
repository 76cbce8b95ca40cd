"""Tests for crawled input with invalid UTF-8 and columns that Spark cannot hash. The malformed data is synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationmart.llm import (
    credentials,
    decontamination,
    language,
    lines,
    packing,
    repeats,
    sharding,
    simhash,
    toxicity,
)
from stationmart.llm.tokens import tokenize_pieces, vocabulary_path
from stationmart.sources.scratch import materialize
from tests.llm.support import make_corpus, to_row_multiset, generate_text

ROWS = [(n, generate_text(n, 40) + ". You idiot") for n in range(6)]


def decontaminated(docs):
    return decontamination.drop_contaminated(
        docs, docs.selectExpr("doc_id as item_id", "'never said' as text")
    )


OPERATORS = {
    "sharding": lambda docs: sharding.shard_documents(docs, 2),
    "repeats": repeats.remove_repeats,
    "toxicity": lambda docs: toxicity.score_toxicity(docs).filter("score >= 0.5"),
    "lines": lines.drop_common_lines,
    "decontamination": decontaminated,
    "packing": lambda docs: packing.pack_pieces(
        docs.withColumn("length", F.lit(5)), 16
    ),
    "language": lambda docs: language.filter_by_language_score(
        docs, language.fit_languages(docs, n_steps=5)
    ),
    "credentials": credentials.find_secrets,
    "simhash": simhash.drop_near_duplicates,
}


@pytest.fixture(scope="module")
def crawled(spark):
    text = F.concat("text", F.lit(b" \xff end \xe2\x82").cast("string"))
    headers = F.create_map(F.lit("status"), F.lit(200))
    return materialize(
        make_corpus(spark, ROWS).withColumns(
            {"text": text, "lang": F.lit("aa"), "headers": headers}
        ),
        "raw",
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_all_rows_and_map_column(crawled, name):
    assert to_row_multiset(
        OPERATORS[name](crawled), "doc_id", "headers.status"
    ) == to_row_multiset((n, 200) for n, _ in ROWS)


def test_invalid_utf8_is_tokenized_as_replacement_characters(crawled):
    path = vocabulary_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(str(path))
    token_ids = {
        n: tokenizer.encode(text + " \ufffd end \ufffd", add_special_tokens=False).ids
        for n, text in ROWS
    }
    expected = ((n, np.array([*token_ids[n], 1], "<u4").tobytes()) for n in token_ids)
    assert to_row_multiset(
        tokenize_pieces(crawled, path, 4096, end_id=1), "doc_id", "ids"
    ) == to_row_multiset(expected)
