"""Raw-line parsing, quarantine reasons and the skew-safe taxi timeline."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from tripgrid.operators.fleet import taxi_timeline
from tripgrid.sources.schemas import TRIP_LINE_SCHEMA

GOOD = ["M1", "L1", "CMT", "1", "N", "2013-01-01 09:30:00", "2013-01-01 09:40:00", "600", "1.5",
        "-73.95", "40.75", "-73.90", "40.70"]


def _lines(spark, rows):
    return spark.createDataFrame([("trip_data_1.csv", i + 1, *r) for i, r in enumerate(rows)], TRIP_LINE_SCHEMA)


def test_timeline_matches_plain_window_numbering(spark):
    # Made-up history: one busy taxi with repeated identical trips and a quiet one.
    rows = []
    for i in range(300):
        rows.append(("BUSY", datetime(2013, 1, 1 + i % 5, 8, i % 7), datetime(2013, 1, 1 + i % 5, 9, i % 3),
                     150 + i % 2, 160, 151, 161))
    rows += [("QUIET", datetime(2013, 1, 2, 8), datetime(2013, 1, 2, 9), 150, 160, 151, 161)] * 3
    schema = ("medallion string, pickup_datetime timestamp, dropoff_datetime timestamp, pickup_x bigint, "
              "pickup_y bigint, dropoff_x bigint, dropoff_y bigint")
    trips = spark.createDataFrame(rows, schema).repartition(5)
    got = taxi_timeline(trips, partitions=6)
    order = [F.desc("pickup_datetime"), F.desc("dropoff_datetime"), "pickup_x", "pickup_y", "dropoff_x", "dropoff_y"]
    brute = trips.withColumn("seq", F.row_number().over(Window.partitionBy("medallion").orderBy(*order)))
    cols = ["medallion", "seq", "pickup_datetime", "dropoff_datetime", "pickup_x", "pickup_y", "dropoff_x",
            "dropoff_y"]
    assert sorted(got.select(*cols).collect()) == sorted(brute.select(*cols).collect())
