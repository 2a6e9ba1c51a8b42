"""Helpers for collecting results and comparing rows regardless of order."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa

from tests.model.facts import Row


def collect_records(df) -> list[Row]:
    return [Row(row) for row in df.toArrow().to_pylist()]


def collect_tuples(df, *columns) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = (
        tuple(row.values())
        for row in collect_records(df.select(*columns or df.columns))
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate(spark, column_fn, texts) -> list:
    """Apply a column function to each text, in order."""
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return df.select(column_fn(df.text)).toArrow()[0].to_pylist()


def assert_same_rows(actual, expected, columns) -> None:
    def to_multiset(rows):
        row_values = ([row.get(name) for name in columns] for row in rows)
        return Counter(
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in row_values
        )

    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        not extra and not missing
    ), f"{columns}\n{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"
