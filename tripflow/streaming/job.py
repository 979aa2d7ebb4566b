"""Start, monitor and stop the queries that make up a streaming job."""

import logging
import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripflow import storage
from tripflow.session import map_concurrently, temporary_settings, get_unset_defaults

log = logging.getLogger(__name__)

Result = Callable[[], DataFrame]
"""Reads a job's current output. Can be called while the job is running or after it has stopped."""

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# Default to RocksDB when no provider is configured, so state can exceed the heap size. Join state
# format 3 keeps both sides in one store per task instead of four.
_ROCKSDB_STATE_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
# A query copies the session config on startup, so queries must not start concurrently.
_QUERY_START_LOCK = threading.Lock()


class StreamJob:
    """A group of streaming queries whose checkpoints and outputs share a root directory.

    Restarting the same queries with the same ``folder`` resumes them from their checkpoints. With
    a trigger ``interval``, such as ``"5 seconds"``, they run until stopped; otherwise they process
    the available input and terminate. Exiting a ``with`` block stops them. ``settings`` are Spark
    SQL settings applied only to these queries.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        settings: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._interval = interval
        self._settings = dict(settings or {})
        self._queries: dict[str, StreamingQuery] = {}
        self._tables: dict[str, Result] = {}

    def __enter__(self) -> "StreamJob":
        return self

    def __exit__(self, *_) -> None:
        self.stop()

    def path(self, name: str) -> str:
        """Return the directory of the named output."""
        return f"{self.folder}/{name}"

    def start(
        self, name: str, writer: DataStreamWriter, closes_windows: bool = False
    ) -> None:
        """Start a query with its own checkpoint location.

        Set ``closes_windows`` for queries that emit rows as the watermark advances. They need a
        no-data micro-batch on each advance; other queries can evict state with their next input.
        """
        trigger = (
            {"processingTime": self._interval}
            if self._interval
            else {"availableNow": True}
        )
        settings = {
            "spark.sql.streaming.noDataMicroBatches.enabled": str(closes_windows)
        }
        if not self._settings.get(
            _STATE_STORE_PROVIDER_KEY,
            self.spark.conf.get(_STATE_STORE_PROVIDER_KEY, None),
        ):
            settings |= get_unset_defaults(self.spark, _ROCKSDB_STATE_CONF)
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", self._checkpoint(name)
        )
        with _QUERY_START_LOCK, temporary_settings(
            self.spark, settings | self._settings
        ):
            self._queries[name] = writer.start()

    def remember(self, name: str, value_factory: Callable[[], str]) -> str:
        """Return a value that is computed on the job's first run and persisted across restarts."""
        path = self._checkpoint(f"{name}.txt")
        if not storage.exists(self.spark, path):
            temp_path = storage.unique_path(self._checkpoint(""), "_note")
            storage.write_text_file(self.spark, temp_path, value_factory())
            storage.move(self.spark, temp_path, path)
        return storage.read_text_file(self.spark, path)

    def expose(self, table: str, result: Result) -> Result:
        """Register a result as a table that can be queried with :meth:`sql`."""
        self._tables[table] = result
        return result

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query against the current contents of the registered tables."""
        for table, result in self._tables.items():
            result().createOrReplaceTempView(table)
        return self.spark.sql(query)

    def catch_up(self) -> None:
        """Block until all available input has been processed."""
        map_concurrently(
            self.spark, StreamingQuery.processAllAvailable, self._queries.values()
        )

    def wait(self, unless: threading.Event | None = None) -> None:
        """Block until all queries terminate or ``unless`` is set. Raise as soon as one fails."""
        running = list(self._queries.values())
        while running and not (unless and unless.is_set()):
            running = [query for query in running if not query.awaitTermination(1)]

    def status(self) -> dict[str, dict[str, object]]:
        """Return each query's active flag, status message and recent progress metrics."""

        def get_query_status(query: StreamingQuery) -> dict[str, object]:
            recent_progress = query.recentProgress
            state_operators = (
                recent_progress[-1].stateOperators if recent_progress else []
            )
            return {
                "active": query.isActive,
                "message": query.status["message"],
                "recent_input_rows": sum(
                    progress.numInputRows for progress in recent_progress
                ),
                "state_rows": sum(
                    operator.numRowsTotal for operator in state_operators
                ),
            }

        return {name: get_query_status(query) for name, query in self._queries.items()}

    def stop(self) -> None:
        """Log the status of all queries and stop them."""
        try:
            if log.isEnabledFor(logging.INFO):
                log.info("stopping %s: %s", self.folder, self.status())
        finally:
            for query in self._queries.values():
                query.stop()

    def _checkpoint(self, name: str) -> str:
        return f"{self.folder}/checkpoints/{name}"
