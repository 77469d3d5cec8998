"""Test harness that runs a streaming job one micro-batch at a time, restarting it between batches."""

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from roadflow.sinks.catalog import read_table
from tests.rows import write_rows


class RestartingStream:
    def __init__(
        self,
        spark: SparkSession,
        database: str,
        folder: Path,
        job: Callable,
        schema: str,
        **options,
    ) -> None:
        self.inbox = folder / "inbox"
        self.checkpoint = folder / "checkpoint"
        self.inbox.mkdir(parents=True)
        self._start = lambda: job(
            spark,
            str(self.inbox),
            database,
            "out",
            str(self.checkpoint),
            trigger="available-now",
            **options,
        )
        self._read = lambda table_name: read_table(spark, database, table_name)
        self._schema = schema
        self.progress = None

    def run(self) -> DataFrame:
        query = self._start()
        assert query.awaitTermination(120)
        self.progress = query.lastProgress
        return self.table()

    def send(self, *rows: dict, landed: str | None = None) -> DataFrame:
        """Write one input batch, run the job and return its output table."""
        write_rows(self.inbox, rows, self._schema, landed)
        return self.run()

    def redo_last_batch(self) -> DataFrame:
        """Replay the last batch, simulating a crash between the sink write and the checkpoint commit."""
        commits_dir = self.checkpoint / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
        output_df = self.run()
        assert self.progress.batchId == last_batch_id
        return output_df

    def table(self, name: str = "out") -> DataFrame:
        return self._read(name)

    def state_rows(self) -> int:
        return sum(operator.numRowsTotal for operator in self.progress.stateOperators)
