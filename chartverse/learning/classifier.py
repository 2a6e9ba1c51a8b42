"""A random forest classifier over named numeric features, shared by the ML jobs."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from chartverse.operators.frames import spread
from chartverse.scratch import materialize
from chartverse.sources.folders import Folder
from chartverse.sources.workspace import Workspace

logger = logging.getLogger(__name__)

# Models are trained on data from before this timestamp and evaluated on the rest.
HOLDOUT_START = datetime(2023, 1, 1, tzinfo=UTC)

_SCORE_BINS = 10_000


@dataclass(frozen=True)
class Classifier:
    """An untrained model definition. ``features`` maps names to SQL expressions; nulls are imputed as -1.

    Training sets larger than ``max_examples`` are uniformly downsampled to at most that many rows.
    """

    name: str
    features: Mapping[str, str]
    trees: int = 20
    depth: int = 6
    min_leaf_rows: int = 3
    max_examples: int = 1_000_000

    def train(
        self, workspace: Workspace, examples: DataFrame, label_col: str
    ) -> SavedModel:
        """Fit on the boolean column ``label_col`` and save the model to a new folder in the workspace."""
        train_df = examples.select(
            self.feature_array().alias("features"),
            col(label_col).cast("double").alias("label"),
        )
        train_df = materialize(train_df, "examples")
        if (count := train_df.count()) > self.max_examples:
            sample_df = train_df.sample(self.max_examples / count, seed=0).limit(
                self.max_examples
            )
            train_df = spread(materialize(sample_df, "sampled-examples"))
        # Add one dummy example per class as a prior, so training succeeds on single-class or empty data.
        prior_df = workspace.spark.range(2, numPartitions=1).selectExpr(
            f"array_repeat(-1D, {len(self.features)})", "double(id)"
        )
        forest = RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="0.6",
            seed=0,
        )
        path = workspace.path(
            f"models/{self.name}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        forest.fit(
            train_df.union(prior_df).withColumn("features", array_to_vector("features"))
        ).save(path)
        return SavedModel(self, workspace, path)

    def feature_array(self) -> Column:
        return expr(
            f"array({', '.join(f'coalesce(double({value}), -1D)' for value in self.features.values())})"
        )


@dataclass(frozen=True)
class SavedModel:
    classifier: Classifier
    workspace: Workspace
    path: str

    def score(self, df: DataFrame) -> DataFrame:
        """Load the saved model and add the predicted probability of the positive class as ``score``."""
        forest = RandomForestClassificationModel.load(self.path)
        scored = forest.transform(
            df.withColumn("features", array_to_vector(self.classifier.feature_array()))
        )
        return scored.select(
            *df.columns, vector_to_array("probability")[1].alias("score")
        )

    def report(self, **quality: float | None) -> dict[str, float | None]:
        """Log the holdout metrics and save them alongside the model."""
        logger.info("%s: %s", self.classifier.name, quality)
        record = {"features": list(self.classifier.features), "quality": quality}
        Folder(self.workspace.spark, self.path).write_json("report.json", record)
        return quality


@dataclass(frozen=True)
class PredictionResult:
    """The predictions and holdout metrics of an ML job."""

    predictions: DataFrame
    quality: dict[str, float | None]


def area_under_roc(scored: DataFrame, label_col: str) -> float | None:
    """Compute ROC AUC, or return None unless both classes are present. Null labels are ignored.

    Scores are first bucketed into 10,000 bins, so only the histogram is collected to the driver.
    """
    histogram = scored.groupBy(F.round(col("score") * _SCORE_BINS)).agg(
        count_if(label_col), count_if(~col(label_col))
    )
    concordant_pairs = positives = negatives = 0
    for _, bin_positives, bin_negatives in sorted(histogram.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
    return (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
