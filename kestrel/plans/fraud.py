"""Banking fraud checks over raw daily transaction and login files.

Each rule works on the latest loaded batch (file) of a raw table.  Copies of
a transaction id or login event id are numbered with ``count_copies``: rules
are evaluated once per distinct row, and the number of output rows per
distinct row is restored at the end, so heavy exact repeats never sit in one
task.  Reference lists (valid countries, one point per country) are joined
without a hint: adaptive execution broadcasts them if their measured size is
below Spark's threshold.  Per-customer sequence
rules (failed-login bursts, impossible travel) use the time-bucketed
look-back of ``operators.sequences``.

Flag tables are filled by insert-only merges: a flag row is added unless its
key is already present; a null key never matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from kestrel.functions.dates import parse_us_minute
from kestrel.functions.geo import EARTH_RADIUS_KM, haversine_km
from kestrel.functions.text import IPV4_LIKE_PATTERN, as_integer, rounded_amount
from kestrel.operators.batches import latest_batch
from kestrel.operators.copies import COUNT, FIRST, count_copies, expand_counts, per_key
from kestrel.operators.merge import insert_only_merge
from kestrel.operators.sequences import minutes_back, with_lookback
from kestrel.session import work_path
from kestrel.sources.staged import LOGIN_FIELDS, TRANSACTION_FIELDS
from kestrel.sources.tables import read_or_empty, read_table

# Allowed transaction types, channels and login statuses.
TXN_TYPES = ["ATM", "POS", "ONLINE", "TRANSFER"]
CHANNELS = ["ATM", "CARD", "ONLINE", "MOBILE"]
LOGIN_STATUSES = ["SUCCESS", "FAILED"]
# Amounts from this value up are unusual; valid amounts lie in 1..MAX_VALID_AMOUNT.
UNUSUAL_AMOUNT = 50000
MAX_VALID_AMOUNT = 49999

TXN_ORDER = TRANSACTION_FIELDS[1:]
LOGIN_ORDER = LOGIN_FIELDS[1:]
RAW_TXN_COLUMNS = TRANSACTION_FIELDS + ["load_time", "batch_id"]
RAW_LOGIN_COLUMNS = LOGIN_FIELDS + ["load_time", "batch_id"]
BURST_FLAG = "Flagged for consecutive failed logins"
TRAVEL_FLAG = "IMPOSSIBLE_TRAVEL"
DEVICE_FLAG = "Device Unknown"
LOGIN_FLAG_COLUMNS = ["event_id", "customer_id", "login_time", "login_status", "ip_address",
                      "device_id", "country", "load_time", "device_flag", "severity", "batch_id"]
TXN_FLAG_COLUMNS = TRANSACTION_FIELDS + ["load_time", "flag", "severity", "batch_id"]


# ------------------------------------------------------------- country tests

def listed_countries(countries: DataFrame) -> DataFrame:
    """Distinct non-null valid country names, as ``_listed``."""
    return countries.filter(F.col("country_name").isNotNull()).select(
        F.col("country_name").alias("_listed")).distinct()


def with_country_listed(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Adds ``_country_listed``: the row's country equals a non-null name."""
    names = listed_countries(countries)
    joined = df.join(names, df["country"] == names["_listed"], "left")
    return joined.withColumn("_country_listed", F.col("_listed").isNotNull()).drop("_listed")


def country_list_has_null(countries: DataFrame) -> bool:
    """Whether the list holds a null name (which makes 'not in list' unknown)."""
    return countries.filter(F.col("country_name").isNull()).limit(1).count() > 0


# -------------------------------------------------------------- transactions

def transaction_checks(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Adds the parsed time, amount value, country test, ``_flag``/``_severity``
    (first failing content test, null if none) and ``_valid`` (all curation
    tests pass)."""
    list_null = country_list_has_null(countries)
    checked = (with_country_listed(df, countries)
               .withColumn("_ts", parse_us_minute("txn_time"))
               .withColumn("_amount", rounded_amount("amount")))
    c = F.col
    not_listed_type = c("txn_type").isNotNull() & ~c("txn_type").isin(*TXN_TYPES)
    not_listed_channel = c("channel").isNotNull() & ~c("channel").isin(*CHANNELS)
    unlisted_country = (c("country").isNotNull() & ~c("_country_listed")) if not list_null else F.lit(False)
    rules: list[tuple[Column, str, str | None]] = [
        (c("customer_id").isNull(), "INVALID_CUSTOMER", "LOW"),
        (c("_ts").isNull(), "INVALID_TXN_TIME", "MEDIUM"),
        (not_listed_type, "INVALID_TXN_TYPE", "LOW"),
        (c("_amount").isNull() | (c("_amount") < 0), "INVALID_AMOUNT", "LOW"),
        (c("_amount") >= UNUSUAL_AMOUNT, "UNUSUAL_AMOUNT", "HIGH"),
        (c("merchant_name").isNull(), "INVALID_MERCHANT", "LOW"),
        (c("city").isNull(), "INVALID_CITY", "MEDIUM"),
        (unlisted_country, "INVALID_COUNTRY", "HIGH"),
        (c("device_id").isNull(), "INVALID_DEVICE", None),
        (not_listed_channel, "INVALID_CHANNEL", "LOW"),
    ]
    flag = severity = None
    for cond, name, sev in rules:
        flag = (F.when(cond, F.lit(name)) if flag is None else flag.when(cond, F.lit(name)))
        if sev:
            named = c("_flag") == name
            severity = F.when(named, F.lit(sev)) if severity is None else severity.when(named, F.lit(sev))
    valid = (c("customer_id").isNotNull() & c("_ts").isNotNull()
             & c("txn_type").isin(*TXN_TYPES)
             & c("_amount").between(1, MAX_VALID_AMOUNT)
             & c("merchant_name").isNotNull() & c("city").isNotNull() & c("device_id").isNotNull()
             & c("_country_listed") & c("channel").isin(*CHANNELS))
    return checked.withColumn("_flag", flag).withColumn("_severity", severity).withColumn(
        "_valid", F.coalesce(valid, F.lit(False)))


def classify_transactions(batch: DataFrame, countries: DataFrame,
                          keys: tuple[str, ...] = ("txn_id",)) -> DataFrame:
    """Distinct rows of a batch with copy counts and their rule outcome.

    Columns: the raw columns, ``_n``, ``_first``, parsed fields, ``_flag``,
    ``_severity``, ``_valid``.
    """
    counted = count_copies(batch.select(*RAW_TXN_COLUMNS), list(keys), TXN_ORDER)
    return transaction_checks(counted, countries)


def flagged_transactions(classified: DataFrame) -> DataFrame:
    """One row per flagged raw row: content flag on every copy, else
    DUPLICATE_RECORD on copies 2..n."""
    has_flag = F.col("_flag").isNotNull()
    rows = F.when(has_flag, F.col(COUNT)).otherwise(
        F.col(COUNT) - F.when(F.col(FIRST), 1).otherwise(0))
    out = (classified.withColumn("_rows", rows)
           .withColumn("flag", F.when(has_flag, F.col("_flag")).otherwise(F.lit("DUPLICATE_RECORD")))
           .withColumn("severity", F.when(has_flag, F.col("_severity")).otherwise(F.lit("LOW"))))
    return expand_counts(out.select(*TXN_FLAG_COLUMNS, "_rows"), "_rows")


def curated_transactions(classified: DataFrame) -> DataFrame:
    """Copy 1 of each valid transaction, time parsed, amount kept as text."""
    kept = classified.filter(F.col(FIRST) & F.col("_valid"))
    return kept.select(*[F.col("_ts").alias("txn_time") if c == "txn_time" else F.col(c)
                         for c in RAW_TXN_COLUMNS])


def unclassified_transactions(classified: DataFrame) -> DataFrame:
    """Copy-1 rows that are neither curated nor flagged."""
    gap = classified.filter(F.col(FIRST) & ~F.col("_valid") & F.col("_flag").isNull())
    return gap.select(*RAW_TXN_COLUMNS)


def flag_transactions(raw: DataFrame, countries: DataFrame, flag_table: str) -> DataFrame:
    """Flag the latest batch and merge insert-only on (txn_id, flag)."""
    flagged = flagged_transactions(classify_transactions(latest_batch(raw), countries))
    return insert_only_merge(flagged, flag_table, ["txn_id", "flag"])


def curate_transactions(raw: DataFrame, countries: DataFrame, curated_table: str) -> DataFrame:
    """Append the latest batch's valid first copies; a batch already present
    in the curated table is not appended again."""
    curated = curated_transactions(classify_transactions(latest_batch(raw), countries))
    return insert_only_merge(curated, curated_table, ["batch_id"])


def transaction_flag_counts(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Flag rows per (batch, flag, severity) with every batch flagged on its own."""
    classified = classify_transactions(raw, countries, keys=("batch_id", "txn_id"))
    has_flag = F.col("_flag").isNotNull()
    rows = F.when(has_flag, F.col(COUNT)).otherwise(F.col(COUNT) - F.when(F.col(FIRST), 1).otherwise(0))
    out = classified.select(
        "batch_id", F.when(has_flag, F.col("_flag")).otherwise(F.lit("DUPLICATE_RECORD")).alias("flag"),
        F.when(has_flag, F.col("_severity")).otherwise(F.lit("LOW")).alias("severity"),
        rows.alias("_rows"))
    return (out.filter(F.col("_rows") > 0).groupBy("batch_id", "flag", "severity")
            .agg(F.sum("_rows").alias("rows")))


# ------------------------------------------------------------------- logins

def login_checks(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Adds ``_ts`` (parsed time), ``_flag``/``_severity`` (first failing test)
    and ``_valid``."""
    c = F.col
    checked = with_country_listed(df, countries).withColumn("_ts", parse_us_minute("login_time"))
    ip_ok = c("ip_address").rlike(IPV4_LIKE_PATTERN)
    status_ok = c("login_status").isin(*LOGIN_STATUSES)
    rules = [
        (c("customer_id").isNull(), "Invalid_customer"),
        (c("_ts").isNull(), "Invalid_date"),
        (c("ip_address").isNull() | ~ip_ok, "Invalid_IP"),
        (c("device_id").isNull(), "Invalid_deviceID"),
        (c("country").isNull() | ~c("_country_listed"), "Invalid_country"),
        (c("login_status").isNull() | ~status_ok, "Invalid_login"),
    ]
    flag = None
    for cond, name in rules:
        flag = F.when(cond, F.lit(name)) if flag is None else flag.when(cond, F.lit(name))
    valid = (c("customer_id").isNotNull() & c("_ts").isNotNull() & F.coalesce(ip_ok, F.lit(False))
             & c("device_id").isNotNull() & c("_country_listed") & F.coalesce(status_ok, F.lit(False)))
    return (checked.withColumn("_flag", flag)
            .withColumn("_severity", F.when(F.col("_flag") == "Invalid_country", "High")
                        .when(F.col("_flag").isNotNull(), "Low"))
            .withColumn("_valid", F.coalesce(valid, F.lit(False))))


FIRST_VALID = "_first_valid"


def judged_logins(batch: DataFrame, countries: DataFrame, keys: tuple[str, ...] = ("event_id",)) -> DataFrame:
    """Distinct rows with copy counts and the outcome of ``login_checks``, from which
    all login rules can start.

    ``_first`` marks copy 1 of an event among all its rows, ``_first_valid`` copy 1
    among the valid ones."""
    checked = login_checks(count_copies(batch.select(*RAW_LOGIN_COLUMNS), list(keys), LOGIN_ORDER), countries)
    among_valid = per_key(*keys, "_valid").orderBy(*[F.col(c).asc_nulls_first() for c in LOGIN_ORDER])
    return checked.withColumn(FIRST_VALID, F.col("_valid") & (F.rank().over(among_valid) == 1)).select(
        *RAW_LOGIN_COLUMNS, COUNT, FIRST, "_flag", "_severity", "_valid", FIRST_VALID)


def as_login_flag_table(flags: DataFrame) -> DataFrame:
    """Flag rows typed as the shared login flag table stores them.

    The rules that start from curated logins carry a typed customer id and
    login time; the table keeps the raw text columns, so every column but the
    load time is stored as text.  Without this, one table would hold files of
    two types for the same column.
    """
    return flags.select(*[F.col(c) if c == "load_time" else F.col(c).cast("string").alias(c)
                          for c in LOGIN_FLAG_COLUMNS])


def _login_flag_rows(df: DataFrame, flag: str, severity: str) -> DataFrame:
    return (df.withColumn("device_flag", F.lit(flag)).withColumn("severity", F.lit(severity))
            .select(*LOGIN_FLAG_COLUMNS))


def valid_login_copies(batch: DataFrame, countries: DataFrame,
                       keys: tuple[str, ...] = ("event_id",)) -> DataFrame:
    """Distinct valid rows with copy counts (copies numbered among valid rows)."""
    valid = login_checks(batch.select(*RAW_LOGIN_COLUMNS), countries).filter("_valid")
    return count_copies(valid.select(*RAW_LOGIN_COLUMNS), list(keys), LOGIN_ORDER)


def curated_logins(batch: DataFrame, countries: DataFrame,
                   keys: tuple[str, ...] = ("event_id",)) -> DataFrame:
    """Copy 1 of each valid event with integer customer id and parsed time."""
    return as_curated_logins(valid_login_copies(batch, countries, keys).filter(F.col(FIRST)))


def as_curated_logins(first: DataFrame) -> DataFrame:
    """Valid events with integer customer id and parsed time; others drop out."""
    typed = first.withColumn("_cid", as_integer("customer_id")).filter(F.col("_cid").isNotNull())
    return typed.select("event_id", F.col("_cid").alias("customer_id"),
                        parse_us_minute("login_time").alias("login_time"), "login_status",
                        "ip_address", "device_id", "country", "load_time", "batch_id")


def duplicate_logins(batch: DataFrame, countries: DataFrame,
                     keys: tuple[str, ...] = ("event_id",)) -> DataFrame:
    """Copies 2..n of valid events, flagged 'Duplicate_Entry'."""
    return as_duplicate_logins(valid_login_copies(batch, countries, keys))


def as_duplicate_logins(counted: DataFrame) -> DataFrame:
    """Flag rows for all copies but the first of counted valid events."""
    extra = counted.withColumn("_extra", F.col(COUNT) - F.when(F.col(FIRST), 1).otherwise(0))
    extra = extra.withColumn("login_status", F.when(F.col("login_status") == "OK", "SUCCESS")
                             .otherwise(F.col("login_status")))
    rows = expand_counts(extra.select(*RAW_LOGIN_COLUMNS, "_extra"), "_extra")
    return _login_flag_rows(rows, "Duplicate_Entry", "Low")


def invalid_logins(batch: DataFrame, countries: DataFrame) -> DataFrame:
    """Every failing raw row, flagged by its first failing test."""
    return as_invalid_logins(login_checks(batch.select(*RAW_LOGIN_COLUMNS), countries))


def as_invalid_logins(checked: DataFrame) -> DataFrame:
    """Flag rows for checked logins that fail a test."""
    return checked.filter(F.col("_flag").isNotNull()).select(*RAW_LOGIN_COLUMNS, F.col("_flag").alias("device_flag"),
                          F.col("_severity").alias("severity")).select(*LOGIN_FLAG_COLUMNS)


def first_devices(batch: DataFrame) -> DataFrame:
    """Per customer, the device of its earliest parsed login (ties: least device)."""
    usable = (batch.withColumn("_ts", parse_us_minute("login_time"))
              .filter(F.col("device_id").isNotNull() & F.col("customer_id").isNotNull()
                      & F.col("_ts").isNotNull()))
    per_pair = usable.groupBy("customer_id", "device_id").agg(F.min("_ts").alias("_first"))
    per_customer = per_pair.groupBy("customer_id").agg(
        F.min(F.struct("_first", "device_id")).alias("_pick"))
    return per_customer.select("customer_id", F.col("_pick.device_id").alias("device_id"))


def new_known_devices(batch: DataFrame, known: DataFrame) -> DataFrame:
    """First devices of customers not yet in the known-device table."""
    return first_devices(batch).join(known.select("customer_id"), "customer_id", "left_anti")


def successful_logins(batch: DataFrame, keys: tuple[str, ...] = ("event_id",)) -> DataFrame:
    """Copy 1 of the events whose copy 1 is a successful login of a customer."""
    return first_successes(count_copies(batch.select(*RAW_LOGIN_COLUMNS), list(keys), LOGIN_ORDER))


def first_successes(counted: DataFrame) -> DataFrame:
    """Successful logins of a customer among the first copies."""
    return counted.filter(F.col(FIRST) & (F.col("login_status") == "SUCCESS")
                          & F.col("customer_id").isNotNull()).select(*RAW_LOGIN_COLUMNS)


def as_unknown_devices(logins: DataFrame) -> DataFrame:
    """Flag rows for logins from devices that are not known."""
    return _login_flag_rows(logins, DEVICE_FLAG, "Medium")


def unknown_device_logins(batch: DataFrame, known: DataFrame) -> DataFrame:
    """Successful first-copy logins from a (customer, device) pair not known."""
    return from_unknown_devices(successful_logins(batch), known)


def from_unknown_devices(success: DataFrame, known: DataFrame) -> DataFrame:
    """Flag rows for logins from a (customer, device) pair not known."""
    pairs = known.select(F.col("customer_id").alias("_kc"), F.col("device_id").alias("_kd"))
    cond = (success["customer_id"] == pairs["_kc"]) & (success["device_id"] == pairs["_kd"])
    return as_unknown_devices(success.join(pairs, cond, "left_anti"))


def failed_login_bursts(curated: DataFrame, burst: int = 5, minutes: int = 10,
                        keys: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """Curated FAILED logins whose (burst-1)-th earlier failure of the same
    customer lies at most ``minutes`` minute boundaries back."""
    failed = curated.filter(F.col("login_status") == "FAILED")
    looked = with_lookback(failed, list(keys), "login_time", ["event_id"], burst - 1, minutes, [])
    hit = looked.filter(F.col("_prev_login_time").isNotNull() & (minutes_back() <= minutes))
    return (hit.withColumn("device_flag", F.lit(BURST_FLAG))
            .withColumn("severity", F.lit("High")).select(*LOGIN_FLAG_COLUMNS))


def country_points(coords: DataFrame) -> DataFrame:
    """One point per country: its row with the least city."""
    pts = coords.groupBy("country").agg(F.min(F.struct("city", "latitude", "longitude")).alias("_p"))
    return pts.select(F.col("country").alias("_pc"), F.col("_p.latitude").alias("_lat"),
                      F.col("_p.longitude").alias("_lng"))


def far_from_previous(logins: DataFrame, time_col: str, tie: list[str], coords: DataFrame, minutes: int = 30,
                      km: float = 100.0, radius_km: float = EARTH_RADIUS_KM,
                      keys: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """Logins within ``minutes`` of the customer's previous one, in the order of
    ``time_col`` and ``tie``, from a country more than ``km`` away."""
    pts = country_points(coords)
    located = logins.join(pts, logins["country"] == pts["_pc"], "left").drop("_pc")
    looked = with_lookback(located, list(keys), time_col, tie, 1, minutes, ["_lat", "_lng"])
    dist = haversine_km("_prev__lat", "_prev__lng", "_lat", "_lng", radius_km)
    return looked.filter(F.col(f"_prev_{time_col}").isNotNull() & (minutes_back() <= minutes)
                         & F.col("_lat").isNotNull() & F.col("_lng").isNotNull()
                         & F.col("_prev__lat").isNotNull() & F.col("_prev__lng").isNotNull()
                         & (dist > km))


def impossible_travel(batch: DataFrame, coords: DataFrame, minutes: int = 30,
                      km: float = 100.0, radius_km: float = EARTH_RADIUS_KM,
                      keys: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """Successful logins within ``minutes`` of the customer's previous
    successful login from a country more than ``km`` away."""
    success = (batch.select(*RAW_LOGIN_COLUMNS).filter(F.col("login_status") == "SUCCESS")
               .withColumn("_ts", parse_us_minute("login_time")))
    hit = far_from_previous(success, "_ts", ["event_id", *LOGIN_ORDER], coords, minutes, km, radius_km, keys)
    return _login_flag_rows(hit.select(*RAW_LOGIN_COLUMNS), TRAVEL_FLAG, "High")


# ------------------------------------------------------------- entry points

def _raw_txn(spark, root):
    return read_table(spark, root, "txn_raw")


def _raw_logins(spark, root):
    return read_table(spark, root, "login_raw")


def _countries(spark, root):
    return read_table(spark, root, "country_list")


def run_latest_transaction_batch(spark: SparkSession, root: str) -> DataFrame:
    return latest_batch(_raw_txn(spark, root)).select(*RAW_TXN_COLUMNS)


def run_curate_transactions(spark: SparkSession, root: str) -> DataFrame:
    return curate_transactions(_raw_txn(spark, root), _countries(spark, root),
                               work_path(spark, "curated_transactions"))


def run_flag_transactions(spark: SparkSession, root: str) -> DataFrame:
    return flag_transactions(_raw_txn(spark, root), _countries(spark, root),
                             work_path(spark, "transaction_flags"))


def run_unclassified_transactions(spark: SparkSession, root: str) -> DataFrame:
    classified = classify_transactions(latest_batch(_raw_txn(spark, root)), _countries(spark, root))
    return unclassified_transactions(classified)


def run_transaction_flag_counts(spark: SparkSession, root: str) -> DataFrame:
    return transaction_flag_counts(_raw_txn(spark, root), _countries(spark, root))


def run_curate_logins(spark: SparkSession, root: str) -> DataFrame:
    curated = curated_logins(latest_batch(_raw_logins(spark, root)), _countries(spark, root))
    return insert_only_merge(curated, work_path(spark, "curated_logins"), ["event_id"])


def run_flag_duplicate_logins(spark: SparkSession, root: str) -> DataFrame:
    dups = duplicate_logins(latest_batch(_raw_logins(spark, root)), _countries(spark, root))
    return insert_only_merge(dups, work_path(spark, "login_flags"), ["event_id", "device_flag"])


def run_flag_invalid_logins(spark: SparkSession, root: str) -> DataFrame:
    bad = invalid_logins(latest_batch(_raw_logins(spark, root)), _countries(spark, root))
    return insert_only_merge(bad, work_path(spark, "login_flags"), ["event_id", "device_flag"])


KNOWN_DEVICE_SCHEMA = "customer_id string, device_id string"


def run_first_known_devices(spark: SparkSession, root: str) -> DataFrame:
    path = work_path(spark, "known_devices")
    known = read_or_empty(spark, path, spark.createDataFrame([], KNOWN_DEVICE_SCHEMA).schema)
    new = new_known_devices(latest_batch(_raw_logins(spark, root)), known)
    return insert_only_merge(new, path, ["customer_id"])


def run_failed_login_burst(spark: SparkSession, root: str) -> DataFrame:
    curated = curated_logins(latest_batch(_raw_logins(spark, root)), _countries(spark, root))
    stored = insert_only_merge(curated, work_path(spark, "curated_logins"), ["event_id"])
    bursts = failed_login_bursts(stored)
    return insert_only_merge(bursts, work_path(spark, "login_flags"), ["event_id", "device_flag"])


def run_unknown_device_logins(spark: SparkSession, root: str) -> DataFrame:
    batch = latest_batch(_raw_logins(spark, root))
    known_path = work_path(spark, "known_devices")
    empty = spark.createDataFrame([], KNOWN_DEVICE_SCHEMA)
    insert_only_merge(new_known_devices(batch, empty), known_path, ["customer_id"])
    known = spark.read.parquet(known_path)
    flags = unknown_device_logins(batch, known)
    return insert_only_merge(flags, work_path(spark, "login_flags"), ["event_id", "device_flag"])


def run_impossible_travel(spark: SparkSession, root: str) -> DataFrame:
    batch = latest_batch(_raw_logins(spark, root))
    flags = impossible_travel(batch, read_table(spark, root, "geo_coords"))
    return insert_only_merge(flags, work_path(spark, "login_flags"), ["event_id", "device_flag"])


def run_scd2_customer_history(spark: SparkSession, root: str) -> DataFrame:
    from kestrel.plans.history import apply_captures
    return apply_captures(read_table(spark, root, "account_history"),
                          read_table(spark, root, "account_changes"),
                          work_path(spark, "customer_history"))


# ------------------------------------------------ reference SQL of each rule

_TXN_ORDER_SQL = ", ".join(f"{c} NULLS FIRST" for c in TXN_ORDER)
LOGIN_ORDER_SQL = ", ".join(f"{c} NULLS FIRST" for c in LOGIN_ORDER)
_LISTED = "(SELECT country_name FROM country_list WHERE country_name IS NOT NULL)"


def timestamp_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}') "
            f"THEN try_strptime({c}, '%m/%d/%Y %H:%M') END")


def _latest(table: str) -> str:
    return (f"SELECT * FROM {table} WHERE batch_id = (SELECT batch_id FROM {table} "
            f"ORDER BY load_time DESC, batch_id DESC LIMIT 1)")


_AMOUNT = ("CASE WHEN regexp_full_match(trim(amount), '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)') "
           "THEN round(TRY_CAST(trim(amount) AS DECIMAL(38,9))) END")


def numbered_transactions_sql(source: str, partition: str = "txn_id") -> str:
    return f"""
  SELECT *, row_number() OVER (PARTITION BY {partition} ORDER BY {_TXN_ORDER_SQL}) AS rn,
         {timestamp_sql('txn_time')} AS ts, {_AMOUNT} AS v
  FROM ({source})"""


_TXN_FLAG_CASE = """
  CASE WHEN customer_id IS NULL THEN 'INVALID_CUSTOMER'
       WHEN ts IS NULL THEN 'INVALID_TXN_TIME'
       WHEN txn_type NOT IN ('ATM', 'POS', 'ONLINE', 'TRANSFER') THEN 'INVALID_TXN_TYPE'
       WHEN v IS NULL OR v < 0 THEN 'INVALID_AMOUNT'
       WHEN v >= 50000 THEN 'UNUSUAL_AMOUNT'
       WHEN merchant_name IS NULL THEN 'INVALID_MERCHANT'
       WHEN city IS NULL THEN 'INVALID_CITY'
       WHEN country NOT IN (SELECT country_name FROM country_list) THEN 'INVALID_COUNTRY'
       WHEN device_id IS NULL THEN 'INVALID_DEVICE'
       WHEN channel NOT IN ('ATM', 'CARD', 'ONLINE', 'MOBILE') THEN 'INVALID_CHANNEL'
       WHEN rn > 1 THEN 'DUPLICATE_RECORD' END"""

_TXN_SEVERITY = """
  CASE flag WHEN 'INVALID_CUSTOMER' THEN 'LOW' WHEN 'INVALID_TXN_TIME' THEN 'MEDIUM'
            WHEN 'INVALID_TXN_TYPE' THEN 'LOW' WHEN 'INVALID_AMOUNT' THEN 'LOW'
            WHEN 'UNUSUAL_AMOUNT' THEN 'HIGH' WHEN 'INVALID_MERCHANT' THEN 'LOW'
            WHEN 'INVALID_CITY' THEN 'MEDIUM' WHEN 'INVALID_COUNTRY' THEN 'HIGH'
            WHEN 'INVALID_CHANNEL' THEN 'LOW' WHEN 'DUPLICATE_RECORD' THEN 'LOW' END"""

TXN_VALID_SQL = f"""
  rn = 1 AND customer_id IS NOT NULL AND ts IS NOT NULL
  AND txn_type IN ('ATM', 'POS', 'ONLINE', 'TRANSFER') AND v BETWEEN 1 AND 49999
  AND merchant_name IS NOT NULL AND city IS NOT NULL AND device_id IS NOT NULL
  AND country IN {_LISTED} AND channel IN ('ATM', 'CARD', 'ONLINE', 'MOBILE')"""

_RAW_TXN = ", ".join(RAW_TXN_COLUMNS)
_TXN_FLAGGED = f"SELECT *, {_TXN_FLAG_CASE} AS flag FROM ({numbered_transactions_sql(_latest('txn_raw'))})"

LATEST_TRANSACTION_BATCH_SQL = _latest("txn_raw")

CURATE_TRANSACTIONS_SQL = f"""
SELECT txn_id, customer_id, ts AS txn_time, txn_type, amount, merchant_name, city, country,
       device_id, channel, load_time, batch_id
FROM ({numbered_transactions_sql(_latest('txn_raw'))}) WHERE {TXN_VALID_SQL}"""

FLAG_TRANSACTIONS_SQL = f"""
SELECT {", ".join(TRANSACTION_FIELDS)}, load_time, flag, {_TXN_SEVERITY} AS severity, batch_id
FROM ({_TXN_FLAGGED}) WHERE flag IS NOT NULL"""

UNCLASSIFIED_TRANSACTIONS_SQL = f"""
SELECT {_RAW_TXN} FROM ({_TXN_FLAGGED}) WHERE flag IS NULL AND NOT coalesce({TXN_VALID_SQL}, false)"""

TRANSACTION_FLAG_COUNTS_SQL = f"""
SELECT batch_id, flag, {_TXN_SEVERITY} AS severity, count(*) AS rows
FROM (SELECT *, {_TXN_FLAG_CASE} AS flag FROM ({numbered_transactions_sql('SELECT * FROM txn_raw', 'batch_id, txn_id')}))
WHERE flag IS NOT NULL GROUP BY 1, 2, 3"""

LOGIN_VALID_SQL = f"""
  customer_id IS NOT NULL AND {timestamp_sql('login_time')} IS NOT NULL
  AND coalesce(regexp_full_match(ip_address, '\\d{{1,3}}\\.\\d{{1,3}}\\.\\d{{1,3}}\\.\\d{{1,3}}'), false)
  AND device_id IS NOT NULL AND country IN {_LISTED} AND login_status IN ('SUCCESS', 'FAILED')"""

_LOGIN_VALID_NUMBERED = f"""
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY {LOGIN_ORDER_SQL}) AS rn
  FROM ({_latest('login_raw')}) WHERE {LOGIN_VALID_SQL}"""

CURATE_LOGINS_SQL = f"""
SELECT event_id, TRY_CAST(customer_id AS INT) AS customer_id, {timestamp_sql('login_time')} AS login_time,
       login_status, ip_address, device_id, country, load_time, batch_id
FROM ({_LOGIN_VALID_NUMBERED})
WHERE rn = 1 AND regexp_full_match(customer_id, '[+-]?\\d+') AND TRY_CAST(customer_id AS INT) IS NOT NULL"""

FLAG_DUPLICATE_LOGINS_SQL = f"""
SELECT event_id, customer_id, login_time,
       CASE WHEN login_status = 'OK' THEN 'SUCCESS' ELSE login_status END AS login_status,
       ip_address, device_id, country, load_time, 'Duplicate_Entry' AS device_flag,
       'Low' AS severity, batch_id
FROM ({_LOGIN_VALID_NUMBERED}) WHERE rn > 1"""

FLAG_INVALID_LOGINS_SQL = f"""
SELECT event_id, customer_id, login_time, login_status, ip_address, device_id, country, load_time,
       flag AS device_flag, CASE WHEN flag = 'Invalid_country' THEN 'High' ELSE 'Low' END AS severity,
       batch_id
FROM (SELECT *, CASE
        WHEN customer_id IS NULL THEN 'Invalid_customer'
        WHEN {timestamp_sql('login_time')} IS NULL THEN 'Invalid_date'
        WHEN ip_address IS NULL OR NOT regexp_full_match(ip_address,
             '\\d{{1,3}}\\.\\d{{1,3}}\\.\\d{{1,3}}\\.\\d{{1,3}}') THEN 'Invalid_IP'
        WHEN device_id IS NULL THEN 'Invalid_deviceID'
        WHEN country IS NULL OR country NOT IN {_LISTED} THEN 'Invalid_country'
        WHEN login_status IS NULL OR login_status NOT IN ('SUCCESS', 'FAILED') THEN 'Invalid_login'
      END AS flag FROM ({_latest('login_raw')}))
WHERE flag IS NOT NULL"""

FIRST_KNOWN_DEVICES_SQL = f"""
SELECT customer_id, device_id FROM (
  SELECT customer_id, device_id, min({timestamp_sql('login_time')}) AS first_seen FROM ({_latest('login_raw')})
  WHERE device_id IS NOT NULL AND customer_id IS NOT NULL AND {timestamp_sql('login_time')} IS NOT NULL
  GROUP BY 1, 2)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY first_seen, device_id) = 1"""

UNKNOWN_DEVICE_LOGINS_SQL = f"""
WITH k AS ({FIRST_KNOWN_DEVICES_SQL}),
b AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY {LOGIN_ORDER_SQL}) AS rn
      FROM ({_latest('login_raw')}))
SELECT event_id, customer_id, login_time, login_status, ip_address, device_id, country, load_time,
       'Device Unknown' AS device_flag, 'Medium' AS severity, batch_id
FROM b WHERE rn = 1 AND login_status = 'SUCCESS' AND customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM k WHERE k.customer_id = b.customer_id AND k.device_id = b.device_id)"""

MINUTES_SQL = "((epoch(date_trunc('minute', {b})) - epoch(date_trunc('minute', {a}))) / 60)"

FAILED_LOGIN_BURST_SQL = f"""
SELECT event_id, customer_id, login_time, login_status, ip_address, device_id, country, load_time,
       'Flagged for consecutive failed logins' AS device_flag, 'High' AS severity, batch_id
FROM (SELECT *, lag(login_time, 4) OVER (PARTITION BY customer_id ORDER BY login_time, event_id) AS p4
      FROM ({CURATE_LOGINS_SQL}) WHERE login_status = 'FAILED')
WHERE p4 IS NOT NULL AND {MINUTES_SQL.format(a='p4', b='login_time')} <= 10"""

IMPOSSIBLE_TRAVEL_SQL = f"""
WITH pts AS (SELECT country AS pc, first(latitude ORDER BY city) AS lat,
                    first(longitude ORDER BY city) AS lng
             FROM geo_coords GROUP BY country),
s AS (SELECT l.*, {timestamp_sql('l.login_time')} AS ts, pts.lat, pts.lng
      FROM ({_latest('login_raw')}) l LEFT JOIN pts ON l.country = pts.pc
      WHERE l.login_status = 'SUCCESS'),
w AS (SELECT *, lag(ts) OVER o AS pts_, lag(lat) OVER o AS plat, lag(lng) OVER o AS plng FROM s
      WINDOW o AS (PARTITION BY customer_id ORDER BY ts NULLS LAST, event_id NULLS FIRST,
                   {LOGIN_ORDER_SQL}))
SELECT event_id, customer_id, login_time, login_status, ip_address, device_id, country, load_time,
       'IMPOSSIBLE_TRAVEL' AS device_flag, 'High' AS severity, batch_id
FROM w
WHERE ts IS NOT NULL AND pts_ IS NOT NULL AND {MINUTES_SQL.format(a='pts_', b='ts')} <= 30
  AND lat IS NOT NULL AND lng IS NOT NULL AND plat IS NOT NULL AND plng IS NOT NULL
  AND 2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin(radians(lat - plat) / 2), 2)
        + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lng - plng) / 2), 2)))) > 100"""
