"""Fitted recipes: the frozen parameters of every stage of a preparation run.

A recipe is an ordered list of fitted stage models. Applying it repeats the run on
other data (new batches, a stream) without refitting: the same fills, fences, log
shifts, vocabularies, scalings and components. It is saved as one JSON document inside a Parquet
file, so it can live on any file system Spark writes to.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from prepforge.operators.base import Entry, StageModel
from prepforge.operators.encode import EncodingModel
from prepforge.operators.impute import ImputationModel
from prepforge.operators.outliers import OutlierModel
from prepforge.operators.reduce import ReductionModel
from prepforge.operators.scale import ScalingModel

MODEL_TYPES = {
    "imputation": ImputationModel,
    "outliers": OutlierModel,
    "encoding": EncodingModel,
    "scaling": ScalingModel,
    "reduction": ReductionModel,
}


class Recipe:
    def __init__(self, stages: list[StageModel] | None = None):
        self.stages = list(stages or [])

    def add(self, *models: StageModel) -> None:
        self.stages.extend(models)

    def apply(self, df: DataFrame) -> DataFrame:
        """Apply every stage in order; works on batch and streaming DataFrames."""
        for m in self.stages:
            df = m.apply(df)
        return df

    def to_json(self) -> str:
        return json.dumps({"stages": [m.to_dict() for m in self.stages]}, sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "Recipe":
        doc = json.loads(text)
        stages = []
        for s in doc["stages"]:
            cls = MODEL_TYPES[s["stage"]]
            stages.append(cls([Entry.from_dict(e) for e in s["entries"]]))
        return Recipe(stages)

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "recipe string").coalesce(1).write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Recipe":
        return Recipe.from_json(spark.read.parquet(path).first()["recipe"])
