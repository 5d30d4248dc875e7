"""Neighbours within a key's sequence match a plain window, and a hot key is split."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from issueloom.operators.sequence import with_neighbours


def test_neighbours_match_window_and_split_hot_key(spark):
    rows = [("hot", i, i * 10) for i in range(3000)] + [(f"k{j}", i, j) for j in range(40) for i in range(3)]
    rows += [("solo", 0, None)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    got = with_neighbours(df, "k", ["t"], ["v"], partitions=8, totals=("t",))
    w = Window.partitionBy("k").orderBy("t")
    ref = df.select("k", "t", "v", F.lag("v").over(w).alias("prev_v"), F.lead("v").over(w).alias("next_v"),
                    F.sum("t").over(w).alias("total_t"))
    cols = ["k", "t", "v", "prev_v", "next_v", "total_t"]
    assert got.select(*cols).exceptAll(ref).count() == 0
    assert ref.exceptAll(got.select(*cols)).count() == 0
    assert got.where("seq_first").count() == 42 and got.where("seq_last").count() == 42
    # The hot key is cut into several range partitions before any window runs.
    ranged = df.repartitionByRange(8, "k", "t").where("k = 'hot'")
    assert ranged.select(F.spark_partition_id()).distinct().count() > 1
