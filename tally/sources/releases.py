"""Released models: readers always find one whole model.

Every model is written to a folder of its own. A release is a numbered one-row
table that names this folder; it exists for readers once its last file does, so
they see the earlier model until then and the new one after.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from tally.operators.bayes import NaiveBayesModel
from tally.sources.store import TableStore


class ModelReleases:
    """The models released under one folder on shared storage."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark, self._store = spark, TableStore(spark, location)

    def _last(self) -> int:
        """The number of the newest release, 0 without any."""
        pattern = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._store.path("release-*/_SUCCESS"))
        found = pattern.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        return max((int(f.getPath().getParent().getName().split("-")[1]) for f in found or []), default=0)

    def publish(self, model: NaiveBayesModel) -> None:
        """Store ``model`` and make it the current one. Of two writers that
        publish at once, the later one fails."""
        name = f"model-{uuid.uuid4().hex[:12]}"
        counts = self._store.write(model.counts, f"{name}/word_counts")
        self._store.write(model.totals, f"{name}/totals")
        release = counts.sparkSession.range(1).selectExpr(
            f"'{name}' AS model", f"'{model.tokenizer}' AS tokenizer", f"double({model.smoothing!r}) AS smoothing")
        release.write.mode("error").parquet(self._store.path(f"release-{self._last() + 1}"))

    def current(self) -> NaiveBayesModel | None:
        """The newest released model."""
        if not (last := self._last()):
            return None
        release = self._store.read(f"release-{last}").first()
        return NaiveBayesModel(self._store.read(f"{release.model}/word_counts"), self._store.read(f"{release.model}/totals"),
                               release.tokenizer, release.smoothing)
