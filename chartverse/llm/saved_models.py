"""Save and load fitted models on any storage that Spark can access.

Data that grows with the training corpus is stored as Parquet and never passes through the driver. Bounded-size arrays
share one file. The metadata file is written last, so a partially saved model cannot be loaded. Nothing is pickled,
so loading a model cannot execute arbitrary code.
"""

from __future__ import annotations

import io
from dataclasses import dataclass, field
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from chartverse.llm.frames import write_table
from chartverse.sources.folders import Folder

DESCRIPTION_FILE = "model.json"
ARRAYS_FILE = "arrays.npz"


@dataclass(frozen=True)
class SavedModel:
    """The persisted state of a model of a given ``kind``. ``values`` must be JSON-serialisable."""

    kind: str
    values: dict[str, Any]
    arrays: dict[str, np.ndarray] = field(default_factory=dict)
    tables: dict[str, DataFrame] = field(default_factory=dict)

    def write(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new or empty folder. Never overwrites, since a running job may be reading the files."""
        folder = Folder(spark, path)
        if folder.names():
            raise FileExistsError(
                f"{path} is not empty; save the model to a new folder"
            )
        for name, df in self.tables.items():
            write_table(df, f"{path}/{name}")
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **self.arrays)
        folder.write_bytes(ARRAYS_FILE, buffer.getvalue())
        folder.write_json(
            DESCRIPTION_FILE,
            {"kind": self.kind, "values": self.values, "tables": list(self.tables)},
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str, kind: str) -> SavedModel:
        """Load a fully saved model of the given ``kind``. Its tables are read lazily from ``path``, not copied."""
        folder = Folder(spark, path)
        if not folder.has(DESCRIPTION_FILE):
            raise FileNotFoundError(f"{path} holds no complete model")
        metadata = folder.read_json(DESCRIPTION_FILE)
        if metadata["kind"] != kind:
            raise ValueError(
                f"{path} holds a {metadata['kind']} model, not a {kind} model"
            )
        arrays = dict(
            np.load(io.BytesIO(folder.read_bytes(ARRAYS_FILE)), allow_pickle=False)
        )
        tables = {
            name: spark.read.parquet(f"{path}/{name}") for name in metadata["tables"]
        }
        return cls(kind, metadata["values"], arrays, tables)
