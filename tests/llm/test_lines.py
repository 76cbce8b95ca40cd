from stationmart.llm.lines import drop_common_lines
from tests.llm.support import (
    make_corpus,
    to_row_multiset,
    uses_python_udf,
    with_conflicting_columns,
)

FOOTER = "All rights reserved é"


def cleaned(spark, rows):
    result = drop_common_lines(with_conflicting_columns(make_corpus(spark, rows)))
    assert not uses_python_udf(result)
    return to_row_multiset(result, "doc_id", "text", "n_lines", "n_dropped")


def test_line_shared_by_three_documents_is_kept_only_in_the_last(spark):
    last_text = f"{FOOTER}\nend\n{FOOTER}"
    rows = [
        (1, f"one\n{FOOTER}\n\ntwo\n"),
        (2, " \tALL RIGHTS reserved é\r"),
        (3, last_text),
        (0, "All rights reserved É"),
    ]
    expected = [
        (1, "one\n\ntwo\n", 5, 1),
        (2, "", 1, 1),
        (3, last_text, 3, 0),
        (0, "All rights reserved É", 1, 0),
    ]
    assert cleaned(spark, rows) == to_row_multiset(expected)


def test_deduplicates_only_lines_of_at_least_20_code_points(spark):
    short_line = "\U0001f600" * 19
    long_line = "é" * 20
    rows = [(n, f"{short_line}  \n{long_line}") for n in range(3)]
    assert cleaned(spark, rows) == to_row_multiset(
        [
            (0, f"{short_line}  ", 2, 1),
            (1, f"{short_line}  ", 2, 1),
            (2, rows[2][1], 2, 0),
        ]
    )


def test_repeats_within_a_document_and_duplicate_rows_count_once(spark):
    repeated_footer = "\n".join([FOOTER] * 3)
    rows = [(1, repeated_footer), (1, repeated_footer), (2, FOOTER)]
    assert cleaned(spark, rows) == to_row_multiset(
        [(1, repeated_footer, 3, 0), (1, repeated_footer, 3, 0), (2, FOOTER, 1, 0)]
    )


def test_nulls_and_empty_texts(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, f"{FOOTER}\nx"),
        (3, FOOTER),
        (3, FOOTER),
        (4, FOOTER),
    ]
    expected = [
        (1, None, 1, 0),
        (2, "", 1, 0),
        (None, "x", 2, 1),
        (3, "", 1, 1),
        (3, "", 1, 1),
        (4, FOOTER, 1, 0),
    ]
    assert cleaned(spark, rows) == to_row_multiset(expected)
    assert cleaned(spark, []) == {}


def test_preserves_line_order_in_very_long_text(spark):
    numbers = [str(n) for n in range(60_000)]
    rows = [(1, f"\n{FOOTER}\n".join(numbers)), (2, FOOTER), (3, FOOTER)]
    assert (1, "\n".join(numbers), 119_999, 59_999) in cleaned(spark, rows)
