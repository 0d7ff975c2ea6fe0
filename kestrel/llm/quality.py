"""Quality rules: fixed limits on text statistics, and robust outliers.

The statistics of every text form a vector.  For each language and source the
centre and covariance of the most central part of the documents are estimated
(minimum covariance determinant), and documents that lie extremely far from the
centre are rejected.  Small groups are judged by all documents of their language,
and small languages by all documents.  All steps are grouped sums over the table of statistics.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.columns import bind
from kestrel.session import work_path
from kestrel.sources.tables import read_table, write_table

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
CENTRAL_SHARE = 0.75
STEPS = 3
MIN_GROUP_ROWS = 100
MAX_DISTANCE = 12.0
# Median of the squared distance from the centre of a normal distribution with
# four dimensions, and the least spread that a dimension is given.
_MEDIAN_SQUARE = 3.3567
_MIN_SPREAD = 0.05
_SPACE = r"[\x20\x09-\x0D]+"
_DIMS = ("v0", "v1", "v2", "v3")
_PAIRS = [(i, j) for i in range(len(_DIMS)) for j in range(i + 1)]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight words which the text holds twice."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = lambda h: F.transform(F.sequence(F.lit(1), F.size(h) - WINDOW_WORDS + 1),
                                    lambda i: F.xxhash64(F.slice(h, i, WINDOW_WORDS)))

    def covered(keys: Column) -> Column:
        ordered = F.sort_array(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
        twice = lambda rows: F.filter(F.transform(rows, lambda row, i: F.when(
            (F.get(rows, i - 1)["key"] == row["key"]) | (F.get(rows, i + 1)["key"] == row["key"]), row["at"])),
            lambda at: at.isNotNull())
        reach = lambda places: F.aggregate(
            F.transform(places, lambda at, i: F.least(F.coalesce(F.get(places, i + 1) - at, F.lit(WINDOW_WORDS)),
                                                      F.lit(WINDOW_WORDS))),
            F.lit(0).cast("long"), lambda total, n: total + n)
        return bind(F.sort_array(bind(ordered, twice)), reach)

    found = lambda keys: F.when(F.size(F.array_distinct(keys)) < F.size(keys), covered(keys)).otherwise(F.lit(0).cast("long"))
    return F.when(F.size(words) > WINDOW_WORDS, bind(bind(hashes, windows), found)).otherwise(F.lit(0).cast("long"))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` without the text, with ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words`` of the whole text; a null text has none."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, _SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\x0c\r", "")) > 0)
    repeated = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words"))
    return (docs.withColumns({
        "_w": bind(words, repeated),
        "word_chars": F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }).withColumns({"n_words": F.col("_w.n_words"), "n_repeat_words": F.col("_w.n_repeat_words")}).drop("_w", "text"))


def _vector() -> dict[str, Column]:
    """Mean word length and the shares of symbols, repeated lines and repeated
    words.  Every share starts from 20 plain words, so short texts vary less."""
    n = F.col("n_words") + 20
    return {"v0": F.log((F.col("word_chars") + 100) / n), "v1": F.log1p(10 * F.col("n_symbols") / n),
            "v2": F.log1p(10 * F.col("n_dup_lines") / n), "v3": F.log1p(F.col("n_repeat_words") / n)}


def _distance(estimate: str = "e") -> Column:
    """Squared Mahalanobis distance, by forward substitution with the Cholesky factor."""
    solved: list[Column] = []
    for i, dim in enumerate(_DIMS):
        known = reduce(lambda a, b: a + b, (F.col(f"{estimate}.l{i}{j}") * solved[j] for j in range(i)), F.lit(0.0))
        solved.append((F.col(dim) - F.col(f"{estimate}.m{i}") - known) / F.col(f"{estimate}.l{i}{i}"))
    return reduce(lambda a, b: a + b, (x * x for x in solved))


def _factor(moments: DataFrame) -> DataFrame:
    """Column ``e`` with centre and Cholesky factor, from means and mean products."""
    frame = moments
    for i, j in _PAIRS:
        own = F.col(f"p{i}{j}") - F.col(f"m{i}") * F.col(f"m{j}") + (_MIN_SPREAD ** 2 if i == j else 0.0)
        rest = reduce(lambda a, k: a - F.col(f"l{i}{k}") * F.col(f"l{j}{k}"), range(j), own)
        value = F.sqrt(F.greatest(rest, F.lit(_MIN_SPREAD ** 2 / 4))) if i == j else rest / F.col(f"l{j}{j}")
        frame = frame.withColumn(f"l{i}{j}", value)
    return frame.withColumn("e", F.struct(*[f"m{i}" for i in range(len(_DIMS))], *[f"l{i}{j}" for i, j in _PAIRS]))


def _with_estimate_group(vectors: DataFrame, groups: list[str], folder: str) -> DataFrame:
    """``vectors`` with ``_groups``, the hashes of all groups a row is in from its own
    to the whole table, and ``_used``, the first of them with enough rows."""
    level = lambda k: F.xxhash64(F.to_json(F.struct(*groups[:k]))) if k else F.lit(0).cast("long")
    rows = vectors.withColumn("_groups", F.array(*[level(k) for k in range(len(groups), -1, -1)]))
    own = write_table(rows.groupBy("_groups").agg(F.count("*").alias("n")), f"{folder}/groups")
    large = own.select(F.explode("_groups").alias("_used"), "n").groupBy("_used").agg(F.sum("n").alias("n")).where(
        (F.col("n") >= MIN_GROUP_ROWS) | (F.col("_used") == 0)).select("_used")
    first = F.min(F.struct("place", "_used"))["_used"].alias("_used")
    used = write_table(own.select(F.col("_groups")[0].alias("_own"), F.posexplode("_groups").alias("place", "_used"))
                       .join(large, "_used").groupBy("_own").agg(first), f"{folder}/used")
    return rows.withColumn("_own", F.col("_groups")[0]).join(used, "_own").drop("_own")


def robust_distances(vectors: DataFrame, groups: list[str]) -> DataFrame:
    """``vectors`` with ``distance``: how many spreads a row lies from its group's centre.

    The first estimate takes the rows near the group's medians.  Each step then
    takes the ``CENTRAL_SHARE`` of rows nearest to the last estimate.  Nulls form
    groups of their own.  Groups of under ``MIN_GROUP_ROWS`` rows say too little:
    their rows are measured from the centre of the group without the last of
    ``groups``, and so on up to the whole table.
    """
    spark, folder = vectors.sparkSession, work_path(vectors.sparkSession, "estimates")
    judged = _with_estimate_group(vectors, groups, folder)
    wanted = spark.read.parquet(f"{folder}/used").select(F.col("_used").alias("_group")).distinct()
    rows = judged.select(F.explode("_groups").alias("_group"), *_DIMS).join(wanted, "_group")
    medians = rows.groupBy("_group").agg(*[
        F.percentile_approx(d, 0.5, 1000).alias(f"m{i}") for i, d in enumerate(_DIMS)])
    start = write_table(medians, f"{folder}/medians")
    apart = reduce(lambda a, b: a + b, ((F.col(d) - F.col(f"m{i}")) ** 2 for i, d in enumerate(_DIMS)))
    measured = rows.join(start, "_group").withColumn("square", apart)
    for step in range(STEPS):
        limits = write_table(measured.groupBy("_group").agg(
            F.percentile_approx("square", CENTRAL_SHARE, 1000).alias("limit")), f"{folder}/limits{step}")
        central = measured.select("_group", "square", *_DIMS).join(limits, "_group").where("square <= limit")
        moments = central.groupBy("_group").agg(
            *[F.avg(d).alias(f"m{i}") for i, d in enumerate(_DIMS)],
            *[F.avg(F.col(_DIMS[i]) * F.col(_DIMS[j])).alias(f"p{i}{j}") for i, j in _PAIRS])
        estimates = write_table(_factor(moments).select("_group", "e"), f"{folder}/{step}")
        measured = rows.join(estimates, "_group").withColumn("square", _distance())
    scales = measured.groupBy("_group").agg(F.percentile_approx("square", 0.5, 1000).alias("middle"))
    final = write_table(estimates.join(scales, "_group"), f"{folder}/final")
    scale = F.greatest(F.col("middle") / _MEDIAN_SQUARE, F.lit(1.0))
    return judged.join(final.withColumnRenamed("_group", "_used"), "_used").withColumn(
        "distance", F.sqrt(_distance() / scale)).drop("_groups", "_used", "e", "middle")


def judge_quality(docs: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Statistics, ``base_failed``, ``distance`` and ``kept`` of every document.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``.  Texts of under 20
    words, null ones included, and those with over 30 % repeated words fail;
    the others are kept unless they are outliers of their language and source, or
    of the next larger group if that one is small.
    Repeated rows each give a row.
    """
    stored = write_table(text_statistics(docs.select("doc_id", "text", "lang", "source")),
                         work_path(docs.sparkSession, "statistics"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = stored.withColumns({"base_failed": failed, **_vector()})
    near = robust_distances(judged, ["lang", "source"])
    return near.withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= max_distance)).drop(*_DIMS)


def run_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough to keep."""
    return judge_quality(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
