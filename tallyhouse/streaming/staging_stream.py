"""The raw delivery as a stream: staging, daily net revenue and late lines.

One streaming query reads raw files as they land and applies the row-by-row part
of the cleaning (dates, defaults, swaps, text). Every micro-batch writes, each
into a folder of its own per batch id (so a replayed batch overwrites itself):

* ``rows``    - its cleaned rows, once, as they come;
* ``removed`` - the order ids it repeats, within itself or from earlier batches,
  however far apart the copies arrived;
* ``late``    - its rows that arrived long after their order date;
* ``daily``   - by how much it changes lines, revenue and net revenue of each
  order day, where the first repeat of an order takes back what the order added.

Staging is ``rows`` without the order ids in ``removed``; rows without an order
id are never repeated copies and all stay. The daily table is the sum of its
changes, so no day is ever recomputed.

Progress lives in the query checkpoint, so a stopped job restarted on the
same folders neither loses nor repeats rows. Nothing is kept in executor memory
between batches: to find earlier copies, a batch looks its order ids up in the
written rows, of which only the narrow columns are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions import measures as M
from tallyhouse.functions.dates import utc_date
from tallyhouse.operators.dedupe import split_by_keys
from tallyhouse.plans import cleaning
from tallyhouse.session import path_exists, work_dir
from tallyhouse.sources import schemas

STAGING_COLUMNS = cleaning.STAGING_COLUMNS

# What the daily table needs of a row, and the type that holds its exact sums.
VALUES = ["order_date", "total_price", "discount"]
SUM = "decimal(38,4)"

# Lines arriving more than this many days after their order date are late.
LATE_AFTER_DAYS = 30


def raw_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw files under ``path`` (a folder or a glob) as a stream with the declared schema.

    Files are picked up oldest first, so files landing in arrival order are
    processed in arrival order.
    """
    reader = spark.readStream.schema(schemas.RAW_SALES).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def cleaned_rows(raw: DataFrame) -> DataFrame:
    """The stateless part of the cleaning, row by row."""
    return cleaning.standardize_text(cleaning.repaired_rows(raw)).select(*STAGING_COLUMNS)


def lag_days(order_date, loaded_at) -> F.Column:
    """Whole days from the order date to the UTC date the line arrived."""
    return F.datediff(utc_date(loaded_at), order_date)


class Outputs:
    """Folders of one streaming pipeline and the tables read from them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rows = f"{self.root}/rows"
        self.removed = f"{self.root}/removed"
        self.late = f"{self.root}/late"
        self.daily = f"{self.root}/daily"
        self.checkpoint = f"{self.root}/_checkpoint"

    def _read(self, path: str, schema: str) -> DataFrame:
        """The table at ``path``, or an empty one before the first batch wrote it.

        The schema is declared, because a batch without rows leaves a folder without files.
        """
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def cleaned(self) -> DataFrame:
        """Every cleaned row with its ``batch_id``, repeated orders included."""
        cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.STAGING.fields)
        return self._read(self.rows, f"{cols}, batch_id bigint")

    def _without_removed(self, df: DataFrame) -> DataFrame:
        return without_orders(df, self._read(self.removed, "order_id string, batch_id bigint"))

    def repeated(self, batch_id: int) -> DataFrame:
        """The order ids that one batch repeats, as it wrote them."""
        return self._read(f"{self.removed}/batch_id={batch_id}", "order_id string, before bigint")

    def staging(self) -> DataFrame:
        """Staging as of the last finished batch: rows whose order id was never repeated."""
        return self._without_removed(self.cleaned().select(*STAGING_COLUMNS))

    def daily_revenue(self) -> DataFrame:
        changes = self._read(self.daily, f"order_date date, lines bigint, revenue {SUM}, net_revenue {SUM}, "
                                         "batch_id bigint")
        return changes.groupBy("order_date").agg(
            F.sum("lines").alias("lines"),
            *[F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(c) for c in ("revenue", "net_revenue")],
        ).where(F.col("lines") > 0)

    def late_lines(self) -> DataFrame:
        flagged = self._read(self.late, "order_id string, order_date date, loaded_at timestamp, lag_days int, "
                                        "batch_id bigint")
        return self._without_removed(flagged.select("order_id", "order_date", "loaded_at", "lag_days"))


def without_orders(df: DataFrame, gone: DataFrame) -> DataFrame:
    """The rows of ``df`` whose order id isn't in ``gone``; few others are shuffled."""
    suspects, single = split_by_keys(df, gone, ["order_id"])
    return single.unionByName(suspects.join(gone.select("order_id"), "order_id", "left_anti"))


def repeated_orders(rows: DataFrame, batch_id: int) -> DataFrame:
    """Order ids of the batch that have several copies by now, with their number of copies ``before`` the batch.

    ``rows`` are the cleaned rows up to the batch, of which only the ids are read.
    """
    ids = rows.where(F.col("order_id").isNotNull()).select("order_id", "batch_id")
    copies = now = ids.where(F.col("batch_id") == batch_id)
    if batch_id > 0:
        copies = now.unionByName(ids.where(F.col("batch_id") < batch_id).join(now.select("order_id"), "order_id", "left_semi"))
    return copies.groupBy("order_id").agg(
        F.count_if(F.col("batch_id") < batch_id).alias("before"), F.count(F.lit(1)).alias("copies")) \
        .where("copies > 1").select("order_id", "before")


def daily_changes(rows: DataFrame, repeated: DataFrame, batch_id: int) -> DataFrame:
    """What the batch adds to each order day, and what it takes back for orders it is the first to repeat."""
    values = rows.select("order_id", "batch_id", *VALUES)
    changes = without_orders(values.where(F.col("batch_id") == batch_id), repeated).select(F.lit(1).alias("sign"), *VALUES)
    if batch_id > 0:
        counted = repeated.where("before = 1")
        suspects, _ = split_by_keys(values.where(F.col("batch_id") < batch_id), counted, ["order_id"])
        changes = changes.unionByName(
            suspects.join(counted, "order_id", "left_semi").select(F.lit(-1).alias("sign"), *VALUES))
    revenue = F.when(F.col("sign") > 0, F.col("total_price")).otherwise(-F.col("total_price"))
    return changes.withColumn("total_price", revenue).groupBy("order_date").agg(
        F.sum("sign").alias("lines"), M.revenue_sum().cast(SUM).alias("revenue"),
        M.net_revenue_sum().cast(SUM).alias("net_revenue"))


def handle_batch(out: Outputs, late_after: int = LATE_AFTER_DAYS):
    """The foreachBatch function: cleaned rows, repeated order ids, late lines and daily changes."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = f"batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(f"{out.rows}/{part}")
        rows = out.cleaned().where(F.col("batch_id") <= batch_id)
        repeated_orders(rows, batch_id).write.mode("overwrite").parquet(f"{out.removed}/{part}")
        lag = lag_days(F.col("order_date"), F.col("loaded_at"))
        rows.where((F.col("batch_id") == batch_id) & (lag > late_after)) \
            .select("order_id", "order_date", "loaded_at", lag.alias("lag_days")) \
            .write.mode("overwrite").parquet(f"{out.late}/{part}")
        daily_changes(rows, out.repeated(batch_id), batch_id).write.mode("overwrite").parquet(f"{out.daily}/{part}")

    return handle


def start(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Start the pipeline from ``source`` into ``root`` (resumes from ``root``'s checkpoint)."""
    out = Outputs(spark, root)
    cleaned = cleaned_rows(raw_stream(spark, source, files_per_batch))
    writer = cleaned.writeStream.option("checkpointLocation", out.checkpoint) \
        .foreachBatch(handle_batch(out))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_to_end(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> Outputs:
    """Process everything that has landed, then stop."""
    start(spark, source, root, files_per_batch).awaitTermination()
    return Outputs(spark, root)


def _raw_glob(data_dir: str) -> str:
    # The file source wants a folder or a glob; a one-letter class matches the single raw file.
    return f"{data_dir.rstrip('/')}/raw_ecommerce_data.parque[t]"


def run_stream_raw_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_to_end(spark, _raw_glob(data_dir), work_dir(spark, "stream_staging")).staging()


def run_stream_daily_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_to_end(spark, _raw_glob(data_dir), work_dir(spark, "stream_daily")).daily_revenue()


def run_stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_to_end(spark, _raw_glob(data_dir), work_dir(spark, "stream_late")).late_lines()


# ---------------------------------------------------------------- reference SQL (DuckDB)

STREAM_RAW_TO_STAGING_SQL = cleaning.CLEAN_RAW_SALES_SQL

STREAM_DAILY_NET_REVENUE_SQL = cleaning.STAGING_CTE_SQL + """
SELECT order_date, count(*)::BIGINT AS lines, sum(total_price)::DOUBLE AS revenue,
       sum(total_price * (1 - discount))::DOUBLE AS net_revenue
FROM staging GROUP BY order_date
"""

STREAM_LATE_ARRIVALS_SQL = cleaning.STAGING_CTE_SQL + """
SELECT order_id, order_date, loaded_at, (timezone('UTC', loaded_at)::DATE - order_date)::INTEGER AS lag_days
FROM staging WHERE timezone('UTC', loaded_at)::DATE - order_date > 30
"""
