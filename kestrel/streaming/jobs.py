"""Stream versions of the fraud and history jobs.

Every job reads a landing folder of files with the file source and handles each
micro-batch in ``foreachBatch`` with the same rules as the batch jobs.  The
streaming checkpoint records which files were consumed; all output and state
live in tables written per micro-batch (``microbatch``), so a restarted job
continues where it stopped and a replayed micro-batch replaces its own rows.

Per-customer sequence rules keep the events as a table partitioned by their day.
A new event can change the outcome of the events after it within the rule's
reach, also when it arrives late, so each micro-batch recomputes the rule for
the customers and days it touched and publishes the complete flag set of each;
the current flags are, per customer and day, the set of the latest micro-batch
that recomputed it.  A micro-batch reads only the days next to its own events,
not the whole past, and no event is dropped for being late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from kestrel.functions.dates import epoch_minute, parse_us_minute
from kestrel.operators.copies import per_key
from kestrel.operators.merge import rows_to_insert
from kestrel.plans import fraud
from kestrel.plans.history import HISTORY_COLUMNS, apply_captures
from kestrel.streaming.microbatch import read_all, read_before, run_available, write_microbatch

DAY_MINUTES = 24 * 60
FLAG_COLUMNS = ["event_id", "customer_id", "login_time", "device_flag", "severity"]


def file_stream(spark: SparkSession, landing: str, schema: StructType, files_at_once: int | None = 1) -> DataFrame:
    """Parquet files of ``landing`` as a stream in arrival order, ``files_at_once``
    (null: all that are there) per micro-batch."""
    reader = spark.readStream.schema(schema)
    if files_at_once:
        reader = reader.option("maxFilesPerTrigger", files_at_once)
    return reader.parquet(landing)


def run_stream(stream: DataFrame, handler, checkpoint: str) -> None:
    """Let ``handler`` take in everything that is new, then stop."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_available(query)


def _day(time: Column | str) -> Column:
    return F.floor(epoch_minute(time) / DAY_MINUTES).cast("long")


# ------------------------------------------------------------------ history

def stream_customer_history(spark: SparkSession, changes_landing: str, changes_schema: StructType,
                            history: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """Apply each captured batch of the change feed as it arrives."""
    def handle(batch: DataFrame, mb_id: int) -> None:
        apply_captures(history, batch, folder)

    run_stream(file_stream(spark, changes_landing, changes_schema), handle, checkpoint)
    return apply_captures(history, spark.createDataFrame([], changes_schema), folder).select(*HISTORY_COLUMNS)


# ------------------------------------------------------------- transactions

def stream_transaction_flags(spark: SparkSession, landing: str, schema: StructType,
                             countries: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Flag each arriving file; insert a flag unless (txn_id, flag) was inserted before."""
    flags_schema = None

    def handle(batch: DataFrame, mb_id: int) -> None:
        nonlocal flags_schema
        flagged = fraud.flagged_transactions(
            fraud.classify_transactions(batch, countries, keys=("batch_id", "txn_id")))
        flags_schema = flagged.schema
        earlier = read_before(spark, out, flagged.schema, mb_id)
        write_microbatch(rows_to_insert(flagged, earlier, ["txn_id", "flag"]), out, mb_id)

    run_stream(file_stream(spark, landing, schema), handle, checkpoint)
    empty = spark.createDataFrame([], schema).withColumn("flag", F.lit("")).withColumn("severity", F.lit(""))
    return read_all(spark, out, empty.select(*fraud.TXN_FLAG_COLUMNS).schema).select(*fraud.TXN_FLAG_COLUMNS)


# ------------------------------------------------------------------- logins

def _judge_by_day(new: DataFrame, time: Column, rule, out: str, mb_id: int) -> None:
    """Store the new events under their day and apply ``rule`` again wherever they count.

    An event counts on its own day and the one after, and the rule there looks back
    into one day more, so the reach of a rule may be up to a day."""
    spark, schema = new.sparkSession, new.schema
    days = write_microbatch(new.withColumn("day", _day(time)), f"{out}/events", mb_id, ("day",)).select(
        "customer_id", F.col("day").cast("long"))
    around = lambda *steps: days.distinct().select("customer_id", F.explode(F.array(
        *[F.col("day") + i for i in steps])).alias("day")).distinct()
    touched = [r["day"] + i for r in days.select("day").distinct().collect() for i in (-1, 0, 1)]
    stored = read_all(spark, f"{out}/events", StructType([*schema.fields, StructField("day", LongType())]))
    events = (stored.filter(F.col("day").isin(touched) & (F.col("mb") <= mb_id))
              .join(around(-1, 0, 1), ["customer_id", "day"], "left_semi").select(schema.names))
    judged = write_microbatch(around(0, 1), f"{out}/judged", mb_id)
    flags = rule(events).withColumn("day", _day(time)).join(judged, ["customer_id", "day"], "left_semi")
    write_microbatch(flags.select(*FLAG_COLUMNS, "day"), f"{out}/flags", mb_id)


def _current_flags(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """Flags of the latest judgement of each customer and day."""
    field = {f.name: f for f in schema.fields} | {c: StructField(c, StringType()) for c in ("device_flag", "severity")}
    day = StructField("day", LongType())
    latest = (read_all(spark, f"{out}/judged", StructType([field["customer_id"], day]))
              .groupBy("customer_id", "day").agg(F.max("mb").alias("mb")))
    flags = read_all(spark, f"{out}/flags", StructType([*[field[c] for c in FLAG_COLUMNS], day]))
    return flags.join(latest, ["customer_id", "day", "mb"], "left_semi").select(*FLAG_COLUMNS)


def stream_failed_login_burst(spark: SparkSession, landing: str, schema: StructType,
                              countries: DataFrame, out: str, checkpoint: str,
                              burst: int = 5, minutes: int = 10) -> DataFrame:
    """Bursts of ``burst`` failed logins within ``minutes`` per customer.

    A first stream validates the arrived files and keeps one login of each event.
    A second one drops events that an earlier micro-batch had, which Spark's state
    store remembers by id, and judges the rest.
    """
    curated = f"{out}/curated"
    keys = ("batch_id", "event_id")
    accepted = fraud.curated_logins(spark.createDataFrame([], schema), countries, keys).schema

    def curate(batch: DataFrame, mb_id: int) -> None:
        logins = fraud.curated_logins(batch, countries, keys)
        first = F.min(F.struct("load_time", "batch_id", *[c for c in logins.columns if c not in ("load_time", "batch_id")]))
        write_microbatch(logins.groupBy("event_id").agg(first.alias("r")).select(
            *[F.col(f"r.{c}") for c in logins.columns]), curated, mb_id)

    def judge(batch: DataFrame, mb_id: int) -> None:
        _judge_by_day(batch.filter("login_status = 'FAILED'"), F.col("login_time"),
                      lambda events: fraud.failed_login_bursts(events, burst, minutes), out, mb_id)

    def judge_new() -> None:
        # Only once something was curated: the file source needs the folder.
        if not read_all(spark, curated, accepted).isEmpty():
            run_stream(file_stream(spark, curated, accepted, None).dropDuplicates(["event_id"]), judge, f"{checkpoint}/judge")

    # What a stopped run has curated is judged before newer files, so the earlier file wins.
    judge_new()
    run_stream(file_stream(spark, landing, schema, None), curate, f"{checkpoint}/curate")
    judge_new()
    return _current_flags(spark, out, accepted)


def stream_impossible_travel(spark: SparkSession, landing: str, schema: StructType,
                             coords: DataFrame, out: str, checkpoint: str,
                             minutes: int = 30, km: float = 100.0) -> DataFrame:
    """Successive successful logins too far apart for the time between them."""
    time = parse_us_minute("login_time")

    def judge(batch: DataFrame, mb_id: int) -> None:
        logins = batch.select(*fraud.RAW_LOGIN_COLUMNS).filter(
            (F.col("login_status") == "SUCCESS") & F.col("customer_id").isNotNull() & time.isNotNull())
        _judge_by_day(logins, time, lambda events: fraud.impossible_travel(events, coords, minutes, km), out, mb_id)

    run_stream(file_stream(spark, landing, schema, None), judge, checkpoint)
    return _current_flags(spark, out, schema)


def stream_unknown_device(spark: SparkSession, landing: str, schema: StructType,
                          known: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """First arrival of each event checked against a static known-device table.

    Files that wait are taken in together.  The ids of earlier events and the known
    devices grow with the customers, so they are joined by sorting, never broadcast."""
    seen_path, flags_path = f"{out}/seen", f"{out}/flags"
    seen_schema = spark.createDataFrame([], "event_id string").schema
    raw_schema = spark.createDataFrame([], schema).select(*fraud.RAW_LOGIN_COLUMNS).schema

    def handle(batch: DataFrame, mb_id: int) -> None:
        arrival = per_key("event_id").orderBy(*[F.col(c).asc_nulls_first()
                                                for c in ("load_time", "batch_id", *fraud.LOGIN_ORDER)])
        first = (batch.select(*fraud.RAW_LOGIN_COLUMNS, F.row_number().over(arrival).alias("_place"))
                 .filter("_place = 1").drop("_place"))
        earlier = read_before(spark, seen_path, seen_schema, mb_id).hint("merge")
        new = rows_to_insert(first, earlier, ["event_id"])
        stored = write_microbatch(new, f"{out}/arrived", mb_id)
        write_microbatch(stored.select("event_id"), seen_path, mb_id)
        success = stored.filter("login_status = 'SUCCESS' and customer_id is not null")
        write_microbatch(fraud.from_unknown_devices(success, known.hint("merge")), flags_path, mb_id)

    run_stream(file_stream(spark, landing, schema, None), handle, checkpoint)
    empty = (spark.createDataFrame([], raw_schema).withColumn("device_flag", F.lit(""))
             .withColumn("severity", F.lit("")).select(*fraud.LOGIN_FLAG_COLUMNS))
    return read_all(spark, flags_path, empty.schema).select(*fraud.LOGIN_FLAG_COLUMNS)
