"""Keys that last over several loads, and number texts."""

from kestrel.functions.text import after_last_comma_number


def test_only_digits_are_numbers(spark):
    texts = {"5d": None, "NaN": None, "Infinity": None, "4,27.10": 27.1, " 12.50 ": 12.5, "a,": None, "-1e2": -100.0, ".5": 0.5}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", after_last_comma_number("t").alias("v"))
    assert {r.t: r.v for r in rows.collect()} == texts
