"""Logging of stage outcomes, in the format read by `tallylake.monitoring.jobs`."""

import json
import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, astuple, dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tallylake.schemas import JOB_RUN
from tallylake.sources.inline import from_rows

logger = logging.getLogger(__name__)


@dataclass
class StageRun:
    """One execution of a stage, matching the `JOB_RUN` schema."""

    run_id: int
    layer: str
    status: str
    started_at: datetime
    finished_at: datetime | None = None
    input_rows: int | None = None
    error_text: str | None = None

    def took_in(self, row_count: int | None) -> None:
        """Record the stage's input row count. None marks the stage as skipped."""
        self.input_rows = row_count or 0
        if row_count is None:
            self.status = "skipped"


class RunLog:
    """Context manager that appends a run's stages to a Parquet folder, even if the run fails."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.stages: list[StageRun] = []

    @contextmanager
    def stage(self, layer: str) -> Iterator[StageRun]:
        """Time the stage for one layer and record any exception it raises."""
        stage = StageRun(time.time_ns(), layer, "succeeded", datetime.now(UTC))
        self.stages.append(stage)
        try:
            yield stage
        except BaseException as error:
            stage.status, stage.error_text = (
                "failed",
                f"{type(error).__name__}: {error}",
            )
            raise
        finally:
            stage.finished_at = datetime.now(UTC)
            logger.info(json.dumps(asdict(stage), default=str))

    def __enter__(self) -> "RunLog":
        return self

    def __exit__(self, *_: object) -> None:
        df = from_rows(self.spark, map(astuple, self.stages), JOB_RUN)
        df.write.parquet(self.path, mode="append")
