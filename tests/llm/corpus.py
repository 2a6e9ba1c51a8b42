"""Small test corpora and related helpers. All text is synthetic."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq

from tests.compare import collect_records
from tests.model.facts import Row

# Names that the operators use for output or intermediate columns.
COLLIDING_COLUMNS = (
    "row",
    "score",
    "fingerprint",
    "identity",
    "least",
    "blob",
    "secrets",
    "spans",
    "version",
    "node",
    "key",
    "position",
    "content",
    "masked",
    "draw",
    "a.b",
)

NO_BROADCASTS = {
    "spark.chartverse.maxBroadcastBytes": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
TINY_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "12345 ... !!!",
    "no break and\x1cother\x85spaces",
    "İstanbul ẞ É é \x00 😀 日本語のテキスト",
]


def prose(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_docs_df(
    spark, rows: Iterable[tuple[int | None, str | None]], num_partitions: int = 3
):
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], schema
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_colliding_columns(df):
    return df.selectExpr("*", *(f"'theirs' AS `{name}`" for name in COLLIDING_COLUMNS))


def assert_colliding_columns_preserved(df, *replaced_columns: str) -> None:
    assert len(set(df.columns)) == len(df.columns)
    rows = collect_records(df)
    assert {
        row[name]
        for row in rows
        for name in COLLIDING_COLUMNS
        if name not in replaced_columns
    } == {"theirs"}


def index_by_id(df, key: str = "doc_id") -> dict[int, Row]:
    rows = collect_records(df)
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def stored(data_dir: str, table: str) -> list[Row]:
    return [
        Row(row) for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def min_component_ids(ids: list[int | None], has_edge) -> list[int | None]:
    """Return the minimum non-null id in each row's connected component, as defined by ``has_edge(row, other)``."""
    result, unvisited = {}, set(range(len(ids)))
    while unvisited:
        component = [unvisited.pop()]
        for row in component:
            neighbours = {other for other in unvisited if has_edge(row, other)}
            unvisited -= neighbours
            component += neighbours
        result |= dict.fromkeys(
            component,
            min((ids[row] for row in component if ids[row] is not None), default=None),
        )
    return [result[row] for row in range(len(ids))]
