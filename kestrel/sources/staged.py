"""Loading staged daily CSV files with batch lineage.

Raw files are headerless CSV with a fixed positional layout and every field
read as text; values are parsed later by the validation rules.  Each row is
tagged with its file name as ``batch_id`` and the time of the load.  Text
fields are quoted (inner quotes doubled), a null field is the unquoted
marker ``\\N`` and an empty text is ``""``, so nulls, empty texts, commas,
line breaks and outer blanks all survive the round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from kestrel.session import work_path
from kestrel.sources.tables import write_table

TRANSACTION_FIELDS = ["txn_id", "customer_id", "txn_time", "txn_type", "amount",
                      "merchant_name", "city", "country", "device_id", "channel"]
LOGIN_FIELDS = ["event_id", "customer_id", "login_time", "ip_address", "device_id",
                "country", "login_status"]

TRANSACTION_SCHEMA = StructType([StructField(c, StringType()) for c in TRANSACTION_FIELDS])
LOGIN_SCHEMA = StructType([StructField(c, StringType()) for c in LOGIN_FIELDS])
COORDINATE_SCHEMA = StructType([StructField("country", StringType()), StructField("city", StringType()),
                                StructField("latitude", DoubleType()), StructField("longitude", DoubleType())])
CUSTOMER_SCHEMA = StructType([
    StructField("customer_id", LongType()), StructField("customer_name", StringType()),
    StructField("home_country", StringType()), StructField("home_city", StringType()),
    StructField("account_type", StringType()), StructField("account_open_date", DateType())])
COUNTRY_SCHEMA = StructType([StructField("country_name", StringType())])

NULL_MARKER = "\\N"

CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


def csv_field(value) -> str:
    """One field in the staged CSV layout."""
    if value is None:
        return NULL_MARKER
    return '"' + str(value).replace('"', '""') + '"'


def csv_reader(spark: SparkSession, schema: StructType):
    return spark.read.schema(schema).options(**CSV_OPTIONS)


def with_lineage(df: DataFrame) -> DataFrame:
    """Adds load_time (time of this load) and batch_id (source file name)."""
    return (df.withColumn("load_time", F.current_timestamp())
            .withColumn("batch_id", F.col("_metadata.file_name")))


def load_staged(spark: SparkSession, path: str, schema: StructType, lineage: bool = True) -> DataFrame:
    """Read staged CSV files at ``path`` (a folder or glob) positionally."""
    df = csv_reader(spark, schema).csv(path)
    return with_lineage(df) if lineage else df


def read_checked(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every record of staged CSV files with the types of ``schema``, or why it has none.

    A record is rejected as 'field count' if it has more or fewer fields than the
    schema, else as 'bad value' if a field can't be read as its type.  Rejected
    records have null fields, a ``reason`` and their text in ``record``; ``file`` is
    the name of the file.
    """
    broken = "_broken"
    texts = StructType([*[StructField(f.name, StringType()) for f in schema.fields], StructField(broken, StringType())])
    # All columns are parsed, whatever is selected: else the fields would not be counted.
    read = (csv_reader(spark, texts).option("columnNameOfCorruptRecord", broken).option("columnPruning", "false").csv(path)
            .withColumn("file", F.col("_metadata.file_name")))
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in schema.fields}
    bad = F.lit(False)
    for name, value in typed.items():
        bad = bad | (F.col(name).isNotNull() & value.isNull())
    reason = F.when(F.col(broken).isNotNull(), "field count").when(bad, "bad value")
    judged = read.withColumn("reason", reason)
    good = F.col("reason").isNull()
    record = F.when(~good, F.coalesce(F.col(broken), F.to_csv(F.struct(*typed))))
    return judged.select(*[F.when(good, value).alias(name) for name, value in typed.items()],
                         "reason", "file", record.alias("record"))


def load_checked(spark: SparkSession, path: str, schema: StructType, table: str, rejected: str) -> DataFrame:
    """Append the good records of staged files to ``table`` and the others, with file,
    reason and text, to ``rejected``; returns all records."""
    records = write_table(read_checked(spark, path, schema), work_path(spark, "records"))
    records.filter("reason is null").select(*schema.names, "file").write.mode("append").parquet(table)
    records.filter("reason is not null").select("file", "reason", "record").write.mode("append").parquet(rejected)
    return records.drop("record")


def append_raw(df: DataFrame, table_path: str) -> DataFrame:
    """Append loaded rows to a raw table partitioned by batch; returns the
    rows of this load as stored."""
    batches = [r[0] for r in df.select("batch_id").distinct().collect()]
    df.write.mode("append").partitionBy("batch_id").parquet(table_path)
    stored = df.sparkSession.read.parquet(table_path)
    return stored.filter(F.col("batch_id").isin(batches))


def load_reference_tables(spark: SparkSession, coordinates_path: str, countries_path: str,
                          out: str) -> dict[str, DataFrame]:
    """Load the country-coordinates and country-list files (no lineage) and
    append them to the two reference tables under ``out``."""
    coords = load_staged(spark, coordinates_path, COORDINATE_SCHEMA, lineage=False)
    countries = load_staged(spark, countries_path, COUNTRY_SCHEMA, lineage=False)
    coords.write.mode("append").parquet(f"{out}/coordinates")
    countries.write.mode("append").parquet(f"{out}/country_list")
    return {"coordinates": spark.read.parquet(f"{out}/coordinates"),
            "country_list": spark.read.parquet(f"{out}/country_list")}
