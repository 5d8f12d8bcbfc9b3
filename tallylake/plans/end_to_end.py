"""Pipeline from the topic through Bronze, Silver and Gold, reconciling each with its source."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallylake.bronze.ingest import start_ingestion
from tallylake.fraud.rules import DEFAULT_RULES, FraudRules
from tallylake.gold.refresh import Gold
from tallylake.plans.incremental import Gate, HourlyRun
from tallylake.plans.run_log import RunLog
from tallylake.schemas import BRONZE, SILVER
from tallylake.silver.store import Silver
from tallylake.sources.files import HadoopPath
from tallylake.sources.inline import empty_dataframe
from tallylake.sources.tables import read_table
from tallylake.sources.topic import Topic
from tallylake.streaming.runner import Run


@dataclass(frozen=True)
class Lakehouse:
    """The layers fed by one topic, stored in `bronze`, `silver` and `gold` folders under `root`."""

    spark: SparkSession
    topic: Topic
    root: str
    merchants_path: str | None = None
    rules: FraudRules = DEFAULT_RULES
    file_format: str = "parquet"
    gate: Gate | None = None

    def run(self) -> None:
        """Ingest new messages and run an `HourlyRun`, logging each stage and failing fast.

        Every stage resumes where it stopped, so reruns are idempotent.
        """
        spark, root = self.spark, self.root
        silver = Silver(
            spark, f"{root}/silver", self.merchants_path, self.file_format, self.rules
        )
        gold = Gold(spark, f"{root}/gold", self.file_format)
        load_job = HourlyRun(self._bronze, silver, gold, root, self.gate)
        with RunLog(spark, load_job.log_path) as log:
            with log.stage("topic"):
                self.topic.read(spark).select("offset").take(1)
            with log.stage("ingestion") as stage:
                stage.took_in(self._ingest())
            if not stage.input_rows and not silver.table.exists:
                silver.build(empty_dataframe(spark, SILVER))
            load_job.run_within(log)

    def gold(self, table_name: str) -> DataFrame:
        """Read a published Gold table."""
        return read_table(self.spark, f"{self.root}/gold/{table_name}")

    @property
    def _bronze(self) -> str:
        return f"{self.root}/bronze"

    def _ingest(self) -> int:
        """Ingest all available messages and return the number of rows added to Bronze."""
        initial_count = self._bronze_rows()
        runner = Run(f"{self.root}/checkpoints/bronze", drain=True)
        start_ingestion(
            self.spark,
            self.topic,
            self._bronze,
            runner,
            "earliest",
            file_format=self.file_format,
        ).awaitTermination()
        return self._bronze_rows() - initial_count

    def _bronze_rows(self) -> int:
        if not HadoopPath(self.spark, self._bronze).exists():
            return 0
        return read_table(self.spark, self._bronze, BRONZE).count()
