"""Read the corpus tables, stored as ``<data_dir>/<name>.parquet``, and locate the default tokenizer model."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chartverse.operators.frames import spread
from chartverse.sources.tables import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one corpus table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def piece_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the default SentencePiece model in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    if not (model_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"set TOKENIZER_DIR to the folder that holds {PIECE_MODEL_FILE}"
        )
    return os.path.join(model_dir, PIECE_MODEL_FILE)
