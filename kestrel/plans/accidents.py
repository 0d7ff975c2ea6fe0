"""Road-accident profiling: missing data, summary statistics, frequency by
place, time profiles, random samples and a location grid.

Column-wise statistics run on the table unpivoted to (column_name, value), so
all numeric columns are summarised by one grouped pass instead of one pass per
column.  Start times are parsed once from text into zone-less timestamps, so
hour, weekday, month and year are the written ones whatever the session time
zone is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from kestrel.functions.dates import parse_iso_second
from kestrel.functions.geo import EARTH_RADIUS_KM, haversine_km
from kestrel.operators.histogram import equal_width_histogram, gaussian_kde
from kestrel.operators.keys import dense_key
from kestrel.operators.profile import missing_counts, missing_percent, preview, table_info
from kestrel.operators.quantiles import exact_order_statistics
from kestrel.operators.ranking import top_k
from kestrel.operators.sampling import exact_sample
from kestrel.session import work_path
from kestrel.sources.headed import load_headed
from kestrel.sources.tables import read_table, write_table

# Numeric columns of the accident table that are summarised.
NUMERIC_COLUMNS = ["severity", "start_lat", "start_lng", "end_lat", "end_lng", "distance_mi",
                   "wind_chill_f", "precipitation_in", "visibility_mi"]
QUARTILES = [0.25, 0.5, 0.75]

CRASH_SCHEMA = StructType([StructField(name, kind()) for name, kind in {
    "id": StringType, "source": StringType, "severity": LongType, "start_time": StringType, "end_time": StringType,
    "start_lat": DoubleType, "start_lng": DoubleType, "end_lat": DoubleType, "end_lng": DoubleType,
    "distance_mi": DoubleType, "city": StringType, "state": StringType, "zipcode": StringType,
    "wind_chill_f": DoubleType, "precipitation_in": DoubleType, "weather_condition": StringType,
    "visibility_mi": DoubleType}.items()])


def _long_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    long = wide.unpivot([], columns, "column_name", "value")
    return long.filter(F.col("value").isNotNull() & ~F.isnan("value"))


def describe(df: DataFrame, columns: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per numeric column."""
    long = _long_numeric(df, columns)
    moments = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    quart = exact_order_statistics(long, "value", QUARTILES, by=["column_name"])
    spark = df.sparkSession
    q = spark.createDataFrame([(s["column_name"], *s["quantiles"]) for s in quart],
                              "column_name string, p25 double, p50 double, p75 double")
    out = moments.join(q, "column_name", "left")
    return out.select("column_name", "count", "mean",
                      F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                      "min", "p25", "p50", "p75", "max")


def approx_quantiles(df: DataFrame, columns: list[str] = NUMERIC_COLUMNS,
                     accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quartiles per column (rank error <= count/accuracy)."""
    long = _long_numeric(df, columns)
    agg = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.percentile_approx("value", QUARTILES, accuracy).alias("_q"))
    return agg.select("column_name", "count", *[F.col("_q")[i].alias(n)
                                                for i, n in enumerate(["p25", "p50", "p75"])])


def load_crash_files(spark: SparkSession, path: str, table_path: str) -> DataFrame:
    """Accident reports of all CSV files at ``path``, written as a typed table.

    Their texts may hold line breaks."""
    return write_table(load_headed(spark, path, CRASH_SCHEMA, multi_line=True), table_path)


def distinct_cities(df: DataFrame) -> DataFrame:
    return df.select("city").distinct()


def city_counts(df: DataFrame) -> DataFrame:
    """Accidents per city (exact text), null city left out."""
    return df.filter(F.col("city").isNotNull()).groupBy("city").agg(
        F.count(F.lit(1)).alias("accidents"))


def top_cities(df: DataFrame, k: int = 20) -> DataFrame:
    ranked = top_k(city_counts(df), [F.col("accidents").desc(), F.col("city").asc()], k)
    return ranked.select("rank", "city", "accidents")


def city_state_counts(df: DataFrame, k: int = 100) -> DataFrame:
    counts = (df.filter(F.col("city").isNotNull() & F.col("state").isNotNull())
              .groupBy("city", "state").agg(F.count(F.lit(1)).alias("accidents")))
    ranked = top_k(counts, [F.col("accidents").desc(), F.col("city").asc(), F.col("state").asc()], k)
    return ranked.select("rank", "city", "state", "accidents")


def top_city_state_pairs(df: DataFrame, k: int = 5) -> DataFrame:
    """The k largest (city, state) groups shown by state only."""
    return city_state_counts(df, k).select("rank", "state", "accidents")


def accidents_per_state(df: DataFrame, k: int = 5) -> DataFrame:
    counts = df.filter(F.col("state").isNotNull()).groupBy("state").agg(
        F.count(F.lit(1)).alias("accidents"))
    return top_k(counts, [F.col("accidents").desc(), F.col("state").asc()], k).select(
        "rank", "state", "accidents")


def city_count_bands(df: DataFrame, threshold: int = 1000) -> DataFrame:
    """Cities with at least ``threshold`` accidents, fewer, and exactly one."""
    n = F.col("accidents")
    wide = city_counts(df).agg(F.count_if(n >= threshold).alias("at_least_1000"),
                               F.count_if(n < threshold).alias("below_1000"),
                               F.count_if(n == 1).alias("exactly_1"))
    return wide.unpivot([], ["at_least_1000", "below_1000", "exactly_1"], "band", "cities")


def cities_in_count_bands(df: DataFrame, threshold: int = 1000) -> DataFrame:
    """The cities of each band of ``city_count_bands``, numbered in order: busy
    cities from most to fewest accidents, the others from fewest to most."""
    n = F.col("accidents")
    listed = city_counts(df).select(
        "city", F.explode(F.array_compact(F.array(
            F.when(n >= threshold, F.struct(F.lit("at_least_1000").alias("band"), (-n).alias("_rank"))),
            F.when(n < threshold, F.struct(F.lit("below_1000").alias("band"), n.alias("_rank"))),
            F.when(n == 1, F.struct(F.lit("exactly_1").alias("band"), n.alias("_rank")))))).alias("_in"))
    numbered = dense_key(listed.select("_in.*", "city"), ["band", "_rank", "city"], "_number")
    starts = numbered.groupBy("band").agg(F.min("_number").alias("_start"))
    return numbered.join(starts, "band").select(
        "band", (F.col("_number") - F.col("_start") + 1).cast("long").alias("position"), "city",
        F.abs("_rank").alias("accidents"))


def city_count_histogram(df: DataFrame, bins: int = 20) -> DataFrame:
    """Histogram of accidents per city on a linear and a log10 scale."""
    x = F.col("accidents").cast("double")
    scaled = city_counts(df).select(F.explode(F.array(
        F.struct(F.lit("linear").alias("scale"), x.alias("v")),
        F.struct(F.lit("log").alias("scale"), F.log10(x).alias("v")))).alias("_s"))
    scaled = scaled.select("_s.scale", "_s.v")
    hist = equal_width_histogram(scaled, "v", bins, by=["scale"], count_name="cities")
    return hist.select("scale", "bin", "lower", "upper", "cities")


def city_count_density(df: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of accidents per city."""
    return gaussian_kde(city_counts(df), "accidents", points)


def with_start(df: DataFrame) -> DataFrame:
    """Adds ``_start``: the start time as a zone-less timestamp (null if unparsed)."""
    return df.withColumn("_start", parse_iso_second("start_time", utc=False))


def parse_start_time(df: DataFrame) -> DataFrame:
    return df.select("id", parse_iso_second("start_time", utc=True).alias("start_ts"))


def accidents_by_hour(df: DataFrame) -> DataFrame:
    """Reports per start hour and percent of all reports (unparsed included)."""
    per_hour = with_start(df).groupBy(F.hour("_start").alias("hour")).agg(
        F.count(F.lit(1)).alias("accidents"))
    total = F.sum("accidents").over(Window.partitionBy())
    return (per_hour.withColumn("pct", F.col("accidents") * 100.0 / total)
            .filter(F.col("hour").isNotNull())
            .select(F.col("hour").cast("int"), "accidents", "pct"))


def _start_hours(df: DataFrame) -> DataFrame:
    return with_start(df).select(F.hour("_start").alias("hour")).filter(F.col("hour").isNotNull())


def hour_histogram(df: DataFrame, bins: int = 24) -> DataFrame:
    """Start hours in ``bins`` equal-width bins from the least to the greatest
    hour, with the count and the density height (count / (rows * bin width))
    that a normalised histogram draws.  Unparsed start times are left out."""
    hist = equal_width_histogram(_start_hours(df), "hour", bins, count_name="accidents")
    width = F.col("upper") - F.col("lower")
    rows = F.sum("accidents").over(Window.partitionBy())
    return hist.withColumn("density", F.when(width > 0, F.col("accidents") / (rows * width)))


def hour_density(df: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of the start hour (the smooth curve drawn over
    the hour histogram)."""
    return gaussian_kde(_start_hours(df), "hour", points)


def _weekday(ts) -> F.Column:
    return F.weekday(F.to_date(ts))


def accidents_by_weekday(df: DataFrame) -> DataFrame:
    """Reports per weekday, 0 = Monday."""
    return (with_start(df).filter(F.col("_start").isNotNull())
            .groupBy(_weekday(F.col("_start")).cast("int").alias("weekday"))
            .agg(F.count(F.lit(1)).alias("accidents")))


def weekend_by_hour(df: DataFrame) -> DataFrame:
    """Saturday and Sunday reports per hour."""
    s = with_start(df).filter(_weekday(F.col("_start")).isin(5, 6))
    return s.groupBy(F.hour("_start").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("accidents"))


def monday_profile(df: DataFrame) -> DataFrame:
    """Monday reports by hour, by month and by year, in one pass."""
    s = with_start(df).filter(_weekday(F.col("_start")) == 0)
    grains = F.array(
        F.struct(F.lit("hour").alias("grain"), F.hour("_start").alias("value")),
        F.struct(F.lit("month").alias("grain"), F.month("_start").alias("value")),
        F.struct(F.lit("year").alias("grain"), F.year("_start").alias("value")))
    return (s.select(F.explode(grains).alias("_g"))
            .groupBy(F.col("_g.grain").alias("grain"), F.col("_g.value").cast("int").alias("value"))
            .agg(F.count(F.lit(1)).alias("accidents")))


def accidents_by_source(df: DataFrame) -> DataFrame:
    return df.groupBy("source").agg(F.count(F.lit(1)).alias("accidents"))


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Exactly floor(fraction * rows) distinct reports chosen at random."""
    n = int(math.floor(fraction * df.count()))
    return exact_sample(df, n, "id", seed).select("id", "city", "state", "start_lat", "start_lng")


def sample_points(df: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Exactly floor(fraction * rows) report locations chosen at random, for a map."""
    n = int(math.floor(fraction * df.count()))
    return exact_sample(df, n, "id", seed).select("id", "start_lat", "start_lng")


def geo_density(df: DataFrame, cell_deg: float = 0.5) -> DataFrame:
    """Reports per latitude/longitude grid cell."""
    located = df.filter(F.col("start_lat").isNotNull() & F.col("start_lng").isNotNull()
                        & ~F.isnan("start_lat") & ~F.isnan("start_lng"))
    return located.groupBy(F.floor(F.col("start_lat") / cell_deg).cast("int").alias("cell_lat"),
                           F.floor(F.col("start_lng") / cell_deg).cast("int").alias("cell_lng")).agg(
        F.count(F.lit(1)).alias("accidents"))


def _cells_around(lat: str, lng: str, reach_km: float) -> Column:
    """Cells of a tenth of a degree whose centres may lie within ``reach_km`` of a point."""
    reach = math.degrees(reach_km / EARTH_RADIUS_KM)
    first = F.greatest(F.floor((F.col(lat) - reach) * 10 - 0.5), F.lit(-900))
    last = F.least(F.ceil((F.col(lat) + reach) * 10 - 0.5), F.lit(899))
    # The circle is widest, in degrees, a little nearer to the pole than its centre.
    width = F.degrees(F.asin(F.lit(math.sin(math.radians(reach))) / F.cos(F.radians(F.col(lat)))))
    round_pole = (F.abs(F.col(lat)) + reach >= 89.9) | (width > 179)
    around = F.when(round_pole, F.sequence(F.lit(-1800), F.lit(1799))).otherwise(F.transform(
        F.sequence(F.floor((F.col(lng) - width) * 10 - 0.5), F.ceil((F.col(lng) + width) * 10 - 0.5)),
        lambda j: (F.pmod(j + 1800, F.lit(3600)) - 1800).cast("int")))
    return F.transform(F.sequence(first, last), lambda i: F.struct(i.cast("int").alias("cell_lat"), around.alias("cell_lngs")))


def heat_map(df: DataFrame, reach_km: float = 25.0, least_heat: float = 1e-6) -> DataFrame:
    """Smooth density of report locations on cells of a tenth of a degree.

    A report adds ``(1 - (d / reach_km)^2)^2`` to every cell whose centre is ``d`` km
    away, if ``d`` is below ``reach_km``.  Reports at one point are counted before
    they are spread, and each task adds up its own cells before the shuffle.
    """
    points = (df.filter(F.col("start_lat").between(-90, 90) & F.col("start_lng").between(-180, 180))
              .groupBy("start_lat", "start_lng").agg(F.count(F.lit(1)).alias("reports")))
    near = (points.withColumn("row", F.explode(_cells_around("start_lat", "start_lng", reach_km)))
            .select("*", F.col("row.cell_lat").alias("cell_lat"), F.explode("row.cell_lngs").alias("cell_lng")))
    part = haversine_km("start_lat", "start_lng", (F.col("cell_lat") + 0.5) / 10, (F.col("cell_lng") + 0.5) / 10) / reach_km
    heat = F.when(part < 1, F.col("reports") * F.pow(1 - part * part, 2))
    return near.groupBy("cell_lat", "cell_lng").agg(F.sum(heat).alias("heat")).filter(F.col("heat") > least_heat)


def accident_heat_map(df: DataFrame, folder: str) -> DataFrame:
    """The heat map with each cell's share of the greatest heat, ``intensity``."""
    cells = write_table(heat_map(df), folder)
    return cells.withColumn("intensity", F.col("heat") / F.lit(cells.agg(F.max("heat")).first()[0]))


# ---------------------------------------------------------------- entry points

def _crashes(spark, root):
    return read_table(spark, root, "crash_reports")


def run_accident_heat_map(spark: SparkSession, root: str) -> DataFrame:
    return accident_heat_map(_crashes(spark, root), work_path(spark, "heat_map"))


def run_crash_preview(spark: SparkSession, root: str) -> DataFrame:
    return preview(_crashes(spark, root), 5)


def run_crash_table_info(spark: SparkSession, root: str) -> DataFrame:
    return table_info(_crashes(spark, root))


def run_crash_null_counts(spark: SparkSession, root: str) -> DataFrame:
    return missing_counts(_crashes(spark, root), "nulls")


def run_crash_missing_percent(spark: SparkSession, root: str) -> DataFrame:
    return missing_percent(_crashes(spark, root))


def run_crash_describe(spark: SparkSession, root: str) -> DataFrame:
    return describe(_crashes(spark, root))


def run_approx_crash_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_quantiles(_crashes(spark, root))


def run_distinct_cities(spark: SparkSession, root: str) -> DataFrame:
    return distinct_cities(_crashes(spark, root))


def run_top_cities(spark: SparkSession, root: str) -> DataFrame:
    return top_cities(_crashes(spark, root))


def run_city_state_counts(spark: SparkSession, root: str) -> DataFrame:
    return city_state_counts(_crashes(spark, root))


def run_top_city_state_pairs(spark: SparkSession, root: str) -> DataFrame:
    return top_city_state_pairs(_crashes(spark, root))


def run_accidents_per_state(spark: SparkSession, root: str) -> DataFrame:
    return accidents_per_state(_crashes(spark, root))


def run_city_count_bands(spark: SparkSession, root: str) -> DataFrame:
    return city_count_bands(_crashes(spark, root))


def run_cities_in_count_bands(spark: SparkSession, root: str) -> DataFrame:
    return cities_in_count_bands(_crashes(spark, root))


def run_city_count_histogram(spark: SparkSession, root: str) -> DataFrame:
    return city_count_histogram(_crashes(spark, root))


def run_city_count_density(spark: SparkSession, root: str) -> DataFrame:
    return city_count_density(_crashes(spark, root))


def run_parse_start_time(spark: SparkSession, root: str) -> DataFrame:
    return parse_start_time(_crashes(spark, root))


def run_accidents_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return accidents_by_hour(_crashes(spark, root))


def run_hour_histogram(spark: SparkSession, root: str) -> DataFrame:
    return hour_histogram(_crashes(spark, root))


def run_hour_density(spark: SparkSession, root: str) -> DataFrame:
    return hour_density(_crashes(spark, root))


def run_accidents_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return accidents_by_weekday(_crashes(spark, root))


def run_weekend_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return weekend_by_hour(_crashes(spark, root))


def run_monday_profile(spark: SparkSession, root: str) -> DataFrame:
    return monday_profile(_crashes(spark, root))


def run_accidents_by_source(spark: SparkSession, root: str) -> DataFrame:
    return accidents_by_source(_crashes(spark, root))


def run_sample_rows(spark: SparkSession, root: str) -> DataFrame:
    return sample_rows(_crashes(spark, root))


def run_sample_points(spark: SparkSession, root: str) -> DataFrame:
    return sample_points(_crashes(spark, root))


def run_geo_density(spark: SparkSession, root: str) -> DataFrame:
    return geo_density(_crashes(spark, root))


# ------------------------------------------------ reference SQL of each profile

_NUMERIC_AS_DOUBLE = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC_COLUMNS)
_LONG = f"""
  SELECT column_name, value FROM (
    UNPIVOT (SELECT {_NUMERIC_AS_DOUBLE} FROM crash_reports)
    ON {", ".join(NUMERIC_COLUMNS)} INTO NAME column_name VALUE value)
  WHERE value IS NOT NULL AND NOT isnan(value)"""
_START = ("CASE WHEN regexp_full_match(start_time, "
          "'\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?') THEN "
          "try_strptime(substr(start_time, 1, 10) || ' ' || substr(start_time, 12, 8), "
          "'%Y-%m-%d %H:%M:%S') + to_microseconds(coalesce(TRY_CAST(rpad(substr("
          "regexp_extract(start_time, '\\.(\\d+)$', 1), 1, 6), 6, '0') AS BIGINT), 0)) END")

CRASH_DESCRIBE_SQL = f"""
SELECT column_name, count(*) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM ({_LONG}) GROUP BY column_name"""

DISTINCT_CITIES_SQL = "SELECT DISTINCT city FROM crash_reports"

TOP_CITIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY accidents DESC, city) AS INT) AS rank, city, accidents
FROM (SELECT city, count(*) AS accidents FROM crash_reports WHERE city IS NOT NULL GROUP BY 1)
QUALIFY rank <= 20"""

CITY_STATE_COUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY accidents DESC, city, state) AS INT) AS rank,
       city, state, accidents
FROM (SELECT city, state, count(*) AS accidents FROM crash_reports
      WHERE city IS NOT NULL AND state IS NOT NULL GROUP BY 1, 2)
QUALIFY rank <= 100"""

TOP_CITY_STATE_PAIRS_SQL = f"SELECT rank, state, accidents FROM ({CITY_STATE_COUNTS_SQL}) WHERE rank <= 5"

ACCIDENTS_PER_STATE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY accidents DESC, state) AS INT) AS rank, state, accidents
FROM (SELECT state, count(*) AS accidents FROM crash_reports WHERE state IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5"""

_CITY_COUNTS = "SELECT city, count(*) AS n FROM crash_reports WHERE city IS NOT NULL GROUP BY 1"

CITY_COUNT_BANDS_SQL = f"""
SELECT 'at_least_1000' AS band, count(*) FILTER (WHERE n >= 1000) AS cities FROM ({_CITY_COUNTS})
UNION ALL SELECT 'below_1000', count(*) FILTER (WHERE n < 1000) FROM ({_CITY_COUNTS})
UNION ALL SELECT 'exactly_1', count(*) FILTER (WHERE n = 1) FROM ({_CITY_COUNTS})"""

CITIES_IN_COUNT_BANDS_SQL = f"""
SELECT 'at_least_1000' AS band, row_number() OVER (ORDER BY n DESC, city) AS position, city, n AS accidents
FROM ({_CITY_COUNTS}) WHERE n >= 1000
UNION ALL SELECT 'below_1000', row_number() OVER (ORDER BY n, city), city, n FROM ({_CITY_COUNTS}) WHERE n < 1000
UNION ALL SELECT 'exactly_1', row_number() OVER (ORDER BY n, city), city, n FROM ({_CITY_COUNTS}) WHERE n = 1"""

CITY_COUNT_HISTOGRAM_SQL = f"""
WITH v AS (SELECT 'linear' AS scale, CAST(n AS DOUBLE) AS v FROM ({_CITY_COUNTS})
           UNION ALL SELECT 'log', log10(n) FROM ({_CITY_COUNTS})),
s AS (SELECT scale, min(v) AS mn, max(v) AS mx FROM v GROUP BY 1),
b AS (SELECT v.scale, CASE WHEN mx = mn THEN 1 ELSE
        least(CAST(floor((v - mn) / (mx - mn) * 20) AS INT) + 1, 20) END AS bin
      FROM v JOIN s USING (scale)),
c AS (SELECT scale, bin, count(*) AS cities FROM b GROUP BY 1, 2),
g AS (SELECT scale, mn, mx, CAST(unnest(range(1, 21)) AS INT) AS bin FROM s)
SELECT g.scale, g.bin, mn + (g.bin - 1) * (mx - mn) / 20 AS lower, mn + g.bin * (mx - mn) / 20 AS upper,
       coalesce(c.cities, 0) AS cities
FROM g LEFT JOIN c USING (scale, bin)"""

CITY_COUNT_DENSITY_SQL = f"""
WITH x AS (SELECT CAST(n AS DOUBLE) AS x FROM ({_CITY_COUNTS})),
s AS (SELECT count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS mn,
             (max(x) - min(x)) / 199 AS step FROM x),
g AS (SELECT CAST(unnest(range(1, 201)) AS INT) AS idx, * FROM s)
SELECT idx, mn + (idx - 1) * step AS point,
       sum(exp(-0.5 * pow((mn + (idx - 1) * step - x) / h, 2))) / (n * h * sqrt(2 * pi())) AS density
FROM g, x GROUP BY idx, mn, step, n, h"""

PARSE_START_TIME_SQL = f"SELECT id, {_START} AS start_ts FROM crash_reports"

ACCIDENTS_BY_HOUR_SQL = f"""
SELECT CAST(hour(t) AS INT) AS hour, count(*) AS accidents,
       count(*) * 100.0 / (SELECT count(*) FROM crash_reports) AS pct
FROM (SELECT {_START} AS t FROM crash_reports) WHERE t IS NOT NULL GROUP BY 1"""

_HOURS = f"SELECT CAST(hour(t) AS DOUBLE) AS v FROM (SELECT {_START} AS t FROM crash_reports) WHERE t IS NOT NULL"

HOUR_HISTOGRAM_SQL = f"""
WITH v AS ({_HOURS}),
s AS (SELECT min(v) AS mn, max(v) AS mx, count(*) AS n FROM v),
b AS (SELECT CASE WHEN mx = mn THEN 1 ELSE least(CAST(floor((v - mn) / (mx - mn) * 24) AS INT) + 1, 24) END
             AS bin FROM v, s),
c AS (SELECT bin, count(*) AS accidents FROM b GROUP BY 1),
g AS (SELECT mn, mx, n, CAST(unnest(range(1, 25)) AS INT) AS bin FROM s)
SELECT g.bin, mn + (g.bin - 1) * (mx - mn) / 24 AS lower, mn + g.bin * (mx - mn) / 24 AS upper,
       coalesce(c.accidents, 0) AS accidents,
       CASE WHEN mx > mn THEN coalesce(c.accidents, 0) / (n * (mx - mn) / 24) END AS density
FROM g LEFT JOIN c USING (bin)"""

HOUR_DENSITY_SQL = f"""
WITH x AS (SELECT v AS x FROM ({_HOURS})),
s AS (SELECT count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS mn,
             (max(x) - min(x)) / 199 AS step FROM x),
g AS (SELECT CAST(unnest(range(1, 201)) AS INT) AS idx, * FROM s)
SELECT idx, mn + (idx - 1) * step AS point,
       sum(exp(-0.5 * pow((mn + (idx - 1) * step - x) / h, 2))) / (n * h * sqrt(2 * pi())) AS density
FROM g, x GROUP BY idx, mn, step, n, h"""

ACCIDENTS_BY_WEEKDAY_SQL = f"""
SELECT CAST(isodow(t) - 1 AS INT) AS weekday, count(*) AS accidents
FROM (SELECT {_START} AS t FROM crash_reports) WHERE t IS NOT NULL GROUP BY 1"""

WEEKEND_BY_HOUR_SQL = f"""
SELECT CAST(hour(t) AS INT) AS hour, count(*) AS accidents
FROM (SELECT {_START} AS t FROM crash_reports) WHERE isodow(t) IN (6, 7) GROUP BY 1"""

MONDAY_PROFILE_SQL = f"""
WITH m AS (SELECT t FROM (SELECT {_START} AS t FROM crash_reports) WHERE isodow(t) = 1)
SELECT 'hour' AS grain, CAST(hour(t) AS INT) AS value, count(*) AS accidents FROM m GROUP BY 2
UNION ALL SELECT 'month', CAST(month(t) AS INT), count(*) FROM m GROUP BY 2
UNION ALL SELECT 'year', CAST(year(t) AS INT), count(*) FROM m GROUP BY 2"""

ACCIDENTS_BY_SOURCE_SQL = "SELECT source, count(*) AS accidents FROM crash_reports GROUP BY 1"

GEO_DENSITY_SQL = """
SELECT CAST(floor(start_lat / 0.5) AS INT) AS cell_lat, CAST(floor(start_lng / 0.5) AS INT) AS cell_lng,
       count(*) AS accidents
FROM crash_reports
WHERE start_lat IS NOT NULL AND start_lng IS NOT NULL AND NOT isnan(start_lat) AND NOT isnan(start_lng)
GROUP BY 1, 2"""
