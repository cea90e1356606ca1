import random

from pyspark.sql.functions import col

from orderlens.llm.expressions import SPANS_SCHEMA, redact
from tests.llm.corpus import make_df
from tests.support import assert_same_rows


def reference_redaction(text, spans):
    segments, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            segments.append(f"{text[cursor : span['start']]}[{span['kind']}]")
        cursor = max(cursor, span["end"])
    return "".join(segments) + text[cursor:]


def run_redaction(spark, cases):
    df = make_df(
        spark,
        [(i, *case) for i, case in enumerate(cases)],
        f"id long, text string, spans {SPANS_SCHEMA}",
    )
    return df.select("id", redact(col("text"), col("spans")))


def test_redacts_nested_adjacent_and_unsorted_spans(spark):
    rng, cases = random.Random(0), []
    for i in range(300):
        text = "".join(rng.choices("ab é😀\n\ufeff", k=rng.randint(1, 30)))
        ranges = [sorted(rng.sample(range(len(text) + 1), 2)) for _ in range(i % 6)]
        cases.append(
            (
                text,
                [
                    {"kind": f"k{end}", "start": start, "end": end}
                    for start, end in ranges
                ],
            )
        )
    assert_same_rows(
        run_redaction(spark, cases),
        enumerate(reference_redaction(*case) for case in cases),
    )


def test_null_and_empty_texts_are_unchanged(spark):
    assert_same_rows(run_redaction(spark, [(None, []), ("", [])]), [(0, None), (1, "")])


def test_redacts_long_text_with_many_spans(spark):
    spans = [
        {"kind": "x", "start": start, "end": start + 5}
        for start in range(0, 2_000_000, 10)
    ]
    assert (
        run_redaction(spark, [("12345 été " * 200_000, spans)]).first()[1]
        == "[x] été " * 200_000
    )
