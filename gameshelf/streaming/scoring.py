"""Streaming popularity scoring for incoming listings."""

from pyspark.sql import DataFrame, SparkSession

from gameshelf.ml.genre_features import NUMERIC_FEATURES
from gameshelf.ml.popularity import PopularityModel
from gameshelf.operators.batch_keys import not_yet_in
from gameshelf.operators.changes import listed
from gameshelf.sources.batch_store import Table, Version
from gameshelf.streaming.runner import StreamJob

SCORES = Table(
    "scores",
    "update_id bigint, appid bigint, scored boolean, probability double, prediction int",
    sorted_by="update_id",
)


class PopularityScores(StreamJob):
    """Scores each update once, excluding delistings, using the model saved at ``model_path``."""

    def __init__(self, spark: SparkSession, store_dir: str, model_path: str):
        super().__init__(spark, store_dir)
        previous_model_path = self.store.latest().notes.get("model", model_path)
        if previous_model_path != model_path:
            raise ValueError(
                f"the scores in {store_dir} come from the model at {previous_model_path}, not {model_path}"
            )
        self._model_path = model_path
        self._model = PopularityModel.load(spark, model_path)

    def _prepare(self, updates: DataFrame) -> DataFrame:
        return listed(updates).select("update_id", "appid", "genres", *NUMERIC_FEATURES)

    def _update(self, listings: DataFrame, tables: Version) -> None:
        tables.notes["model"] = self._model_path
        tables.append(
            SCORES,
            self._model.score(not_yet_in(tables.read(SCORES), listings, ["update_id"])),
        )

    def result(self) -> DataFrame:
        """Return one row per ``update_id`` with ``appid``, ``scored``, ``probability`` and ``prediction``."""
        return self.store.read(SCORES)
