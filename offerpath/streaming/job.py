"""Base class for streaming jobs: checkpointing, and micro-batches applied as idempotent loads."""

from abc import ABC, abstractmethod
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from offerpath.session import session_settings
from offerpath.workspace import materialise, scratch_scope

_STATE_STORE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# A query copies the session config on start, so only one job may override it at a time.
_start_lock = Lock()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task. An aggregation combines them
    before the shuffle, and a row is new if all its occurrences have the same batch timestamp.
    """
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and its tables in ``folder``.

    After a failure Spark replays the last micro-batch with the same batch ID. Table writes are
    idempotent per load ID, which gives exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming transformations: filters, deduplication and running aggregates.

        For an aggregation, each micro-batch contains only the updated rows.
        """

    @abstractmethod
    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        """Update the job's tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last completed micro-batch."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``; if unset, process the available data and stop.

        Late data is never dropped, so state grows without bound. It is stored off-heap in
        RocksDB unless the session configures a state store provider.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._run_batch)
            .trigger(**trigger)
        )
        with _start_lock:
            state_store_conf = {
                _STATE_STORE_PROVIDER_SETTING: self.spark.conf.get(
                    _STATE_STORE_PROVIDER_SETTING, _ROCKSDB_PROVIDER
                )
            }
            with session_settings(self.spark, state_store_conf):
                return writer.start()

    def settle(self, batch_df: DataFrame) -> DataFrame:
        """Materialise a micro-batch exactly once and read it back in the job's own session.

        The streaming session disables adaptive query execution, which joins need for skewed keys.
        """
        return materialise(batch_df, self.spark)

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch_df, f"batch-{batch_id}")
