"""The bucketed running folds equal a plain per-key window, on rows built here."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import spark_rows
from sparkcare.operators.windows import next_value, running


def _rows():
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        key = 1 if i < 400 else rnd.randint(2, 9)  # one key holds two thirds of the rows
        day = dt.datetime(2022, 1, 1) + dt.timedelta(days=rnd.randint(0, 700), hours=rnd.randint(0, 23))
        v = None if rnd.random() < 0.4 else rnd.randint(0, 50)
        rows.append((key, day, i, v))
    return rows


def test_running_matches_window(spark):
    df = spark.createDataFrame(_rows(), "k int, t timestamp_ntz, id int, v int")
    got = running(df, "k", ["t", "id"], {
        "last_v": ("last", F.col("v")), "first_v": ("first", F.col("v")),
        "max_v": ("max", F.col("v")), "min_v": ("min", F.col("v"))})
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select("*", F.last("v", ignorenulls=True).over(w).alias("last_v"),
                     F.first("v", ignorenulls=True).over(w).alias("first_v"),
                     F.max("v").over(w).alias("max_v"), F.min("v").over(w).alias("min_v"))
    cols = ["k", "t", "id", "v", "last_v", "first_v", "max_v", "min_v"]
    assert spark_rows(got.select(*cols)) == spark_rows(want.select(*cols))


def test_next_value_matches_lead(spark):
    df = spark.createDataFrame(_rows(), "k int, t timestamp_ntz, id int, v int")
    got = next_value(df, "k", ["t", "id"], "t", "next_t")
    want = df.withColumn("next_t", F.lead("t").over(Window.partitionBy("k").orderBy("t", "id")))
    assert spark_rows(got.select("k", "id", "next_t")) == spark_rows(want.select("k", "id", "next_t"))
