"""Train the loss model once and keep it where later applications find it."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachboard.model import Model
from breachboard.operators.models import train_loss_model
from breachboard.sources.workspace import lasting_root

#: To be raised when features or training change, so that older models are not used.
MODEL_VERSION = 1
PUBLISHED = (
    "mae_model double, mae_median_baseline double, held_out_rows long, training_median double, "
    "location string, published_at timestamp"
)


@dataclass(frozen=True)
class SavedLossModel:
    """A stored model, and the median of the labels that it was trained on."""

    location: str
    training_median: float | None

    def load(self) -> PipelineModel:
        return PipelineModel.load(f"{self.location}/model")


def publish_loss_model(spark: SparkSession, cleaned: Model, state: str) -> DataFrame:
    """Train on the cleaned tables of ``state`` and store the model. Returns its
    predictions for held-out incidents.

    The record with the held-out error is written last, so a model that was
    only stored in part is never found.
    """
    trained = train_loss_model(cleaned)
    location = f"{_models(spark, state)}-{uuid.uuid4().hex}"
    trained.model.write().save(f"{location}/model")
    record = trained.metrics.withColumns({"location": F.lit(location), "published_at": F.current_timestamp()})
    record.coalesce(1).write.parquet(f"{location}/published")
    return trained.predictions


def find_loss_model(spark: SparkSession, state: str) -> SavedLossModel | None:
    """The model published last for this state of the raw tables, if any."""
    try:
        records = spark.read.schema(PUBLISHED).parquet(f"{_models(spark, state)}-*/published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    last = records.orderBy(F.desc("published_at"), "location").first()
    return SavedLossModel(last["location"], last["training_median"]) if last else None


def _models(spark: SparkSession, state: str) -> str:
    return f"{lasting_root(spark)}/loss-model-{MODEL_VERSION}-{state}"
