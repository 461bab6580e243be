"""Running a file stream through a replay-safe batch function."""

from __future__ import annotations

import datetime as dt
import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplake.sources.tables import HadoopFS
from pyspark.sql.types import StructType


def run_file_stream(spark: SparkSession, path: str, schema: StructType | str,
                    process: Callable[[DataFrame, int], None], checkpoint: str,
                    max_files_per_trigger: int | None = None, name: str | None = None) -> None:
    """Process every Parquet file now under ``path`` in micro-batches, then stop.

    Files are taken in modification-time order, which is their arrival order.

    Progress lives in ``checkpoint``: a stopped run resumes after the last
    committed batch, and a batch that was running when it stopped is replayed
    with the same id, so ``process`` must give the same result when replayed.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(path)
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


NULL_DATE = "__HIVE_DEFAULT_PARTITION__"


class DatedStage:
    """Rows staged by a date column, append-only, with an index from each date to its folders.

    Each attempt at a batch writes a fresh folder with a subfolder for each of its dates (days,
    or months by their first day), then leaves a marker in each date's index. A reader lists only their
    markers and opens only their folders, however many batches there were. All attempts at a
    batch hold the same rows and one is read for each date, so a batch replayed after a failure
    counts once, and a half-written attempt is never read.
    """

    def __init__(self, spark: SparkSession, base: str, column: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self.column = column
        self._fs = HadoopFS(spark, self.base)

    def write(self, rows: DataFrame, batch_id: int) -> list[dt.date | None]:
        """Stage a batch; returns its dates in order, None last for rows without one."""
        attempt = f"{batch_id}-{uuid.uuid4().hex}"
        # few files for each date, but a busy one's rows still come from several tasks
        rows.hint("rebalance", self.column).write.partitionBy(self.column).parquet(f"{self.base}/rows/{attempt}")
        leaves = [n for n in self._fs.list_dirs(f"{self.base}/rows/{attempt}") if n.startswith(f"{self.column}=")]
        dates = [leaf.split("=", 1)[1] for leaf in leaves]
        for day in dates:
            self._fs.mark(f"{self.base}/dates/{day}/{attempt}")
        return [None if day == NULL_DATE else dt.date.fromisoformat(day) for day in dates]

    def folders(self, dates: list[dt.date | None]) -> list[str]:
        """The folders with the rows of ``dates``: one for each date and batch that has such rows."""
        found = []
        for day in (NULL_DATE if d is None else d.isoformat() for d in dates):
            attempts = {name.split("-")[0]: name for name in self._fs.list_names(f"{self.base}/dates/{day}")}
            found += [f"{self.base}/rows/{attempt}/{self.column}={day}" for attempt in attempts.values()]
        return found

    def read(self, dates: list[dt.date | None]) -> DataFrame:
        """All staged rows of ``dates`` (at least one of which has rows), without the date column."""
        return self.spark.read.parquet(*self.folders(dates))
