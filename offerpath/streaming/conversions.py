"""Match the stream of served offers with the stream of purchases."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
)

from offerpath.functions.clock import MICROS_PER_MINUTE, epoch_micros
from offerpath.operators.feedback import CONVERSION_MINUTES
from offerpath.operators.transactions import filter_purchases
from offerpath.sources.tables import SlicedTable
from offerpath.streaming.job import StreamJob
from offerpath.workspace import materialise

_MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE

# Join key: an offer only matches purchases with the same transaction, item and period.
_MATCH_KEY = ("transactid", "item", "period")
_CONVERSION_COLUMNS = ("request_id", "slot", "item", "shown_at")


class ConversionMatcher(StreamJob):
    """Emits an offer once if its item is bought in the same transaction within ``within_minutes``.

    Time is bucketed into periods of that length, so an offer can only convert in its own period
    or the next. The first and last purchase time per transaction, item and period are enough to
    detect a conversion. Each offer therefore joins to at most two rows, however often the item is
    bought, whereas a stream-stream join would produce every pair. Both sides are stored in a
    table, so late data is never dropped, and a batch reads only the days it affects.
    """

    def __init__(
        self, spark: SparkSession, folder: str, within_minutes: int = CONVERSION_MINUTES
    ):
        super().__init__(spark, folder)
        self._within = within_minutes * MICROS_PER_MINUTE
        day = expr(f"period div {_MICROS_PER_DAY}")
        self._events = SlicedTable(spark, f"{folder}/events", day)
        schema = "request_id bigint, slot int, item string, shown_at timestamp_ntz, period bigint"
        self._conversions = SlicedTable(spark, f"{folder}/conversions", day, schema)

    def prepare(self, served: DataFrame, log: DataFrame) -> DataFrame:
        shown_period = self._period(epoch_micros(col("shown_at")))
        offers = served.select(
            "transactid",
            *_CONVERSION_COLUMNS,
            explode(array(shown_period, shown_period + self._within)).alias("period"),
        )
        purchase_micros = epoch_micros(col("ts"))
        purchases = filter_purchases(log).select(
            "transactid",
            col("itemid").alias("item"),
            purchase_micros.alias("bought"),
            self._period(purchase_micros).alias("period"),
        )
        return offers.unionByName(purchases, allowMissingColumns=True).dropna(
            subset=list(_MATCH_KEY)
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        # Store each purchase as a span with a null end. Merging the spans reuses the join's shuffle.
        events = batch_df.withColumnRenamed("bought", "first")
        self._events.append(events.withColumn("last", lit(None).cast("long")), load_id)
        periods = materialise(
            self._events.read_loads(load_id).select("period").distinct()
        )
        if not (days := self._events.slices_of(periods)):
            return
        # Safe to broadcast: the periods scale with the batch's time range, not its row count.
        affected_events = self._events.read_slices(days).join(
            broadcast(periods), "period", "left_semi"
        )
        converted = materialise(self._converted(affected_events))
        emitted = self._conversions.read_slices(self._conversions.slices_of(converted))
        self._conversions.append(
            converted.join(emitted, ["request_id", "slot"], "left_anti"), load_id
        )

    def read(self) -> DataFrame:
        return self._conversions.read().select(*_CONVERSION_COLUMNS)

    def _period(self, micros: Column) -> Column:
        return micros - pmod(micros, lit(self._within))

    def _converted(self, events: DataFrame) -> DataFrame:
        """Return the offers in ``events`` with a matching purchase, shuffling each side once."""
        is_purchase = col("first").isNotNull()
        offers = events.where(~is_purchase).drop("first", "last").alias("offer")
        purchase_spans = (
            events.where(is_purchase)
            .groupBy(*_MATCH_KEY)
            .agg(
                F.min("first").alias("first"),
                F.max(coalesce("last", "first")).alias("last"),
            )
            .alias("span")
        )
        shown_micros = epoch_micros(col("shown_at"))
        key_conditions = [
            col(f"offer.{name}") == col(f"span.{name}") for name in _MATCH_KEY
        ]
        time_conditions = [
            col("last") >= shown_micros,
            col("first") <= shown_micros + self._within,
        ]
        return (
            offers.join(purchase_spans, key_conditions + time_conditions, "left_semi")
            .select(*_CONVERSION_COLUMNS, self._period(shown_micros).alias("period"))
            .distinct()
        )
