"""Judge captured pages by the list entries that held when they were fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:@]+)"


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, without a final dot; empty if it has none."""
    return F.regexp_replace(F.lower(F.regexp_extract(url, HOST, 1)), r"\.$", "")


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Turn dated entries into intervals.

    ``changes`` has ``list_name``, ``domain``, ``changed_at`` and ``listed``
    (whether the list has the domain from then on). Returns ``list_name``,
    ``domain``, ``valid_from`` and ``valid_to`` (null: still valid; not part of
    the interval). Of changes at the same time, a listing wins. Rows with a
    null in any of the four are left out.
    """
    known = changes.dropna(subset=["list_name", "domain", "changed_at", "listed"])
    once = known.groupBy("list_name", F.lower("domain").alias("domain"), "changed_at").agg(F.max("listed").alias("listed"))
    # One row per change of one domain on one list: short even for busy domains.
    order = Window.partitionBy("list_name", "domain").orderBy("changed_at")
    return once.withColumn("valid_to", F.lead("changed_at").over(order)).where("listed").select("list_name", "domain", F.col("changed_at").alias("valid_from"), "valid_to")


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Find the list entries in force for each capture when it was fetched.

    ``captures`` has ``capture_id``, ``url`` and ``fetched_at``; an entry covers
    its domain and all below it. Returns a row per row of ``captures``:
    ``capture_id``, ``lists`` (names of the lists that had it, sorted) and
    ``domain`` (the most specific entry, null if none). URLs without a host and
    captures without a time match nothing; ids may be null or repeat. An empty
    table gives no rows.
    """
    entries = validity_intervals(changes)
    rows = captures.select("capture_id", host_of(F.coalesce("url", F.lit(""))).alias("host"), F.col("fetched_at").alias("at"))
    # The host and the time decide alone, so each pair of them is judged once.
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    # Most captures are of hosts without entries; the host's own parents find those that have some.
    asked = rows.select("host", "at").distinct().select("host", "at", F.explode(above).alias("asked"))
    active = (F.col("asked") == F.col("domain")) & (F.col("at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to")))
    found = asked.join(entries, active, "left")
    longest = F.max(F.when(F.col("domain").isNotNull(), F.struct(F.length("domain").alias("length"), "domain")))
    judged = found.groupBy("host", "at").agg(F.array_sort(F.collect_set("list_name")).alias("lists"), longest["domain"].alias("domain"))
    same = (F.col("r.host") == F.col("j.host")) & F.col("r.at").eqNullSafe(F.col("j.at"))
    return rows.alias("r").join(judged.alias("j"), same).select("capture_id", "lists", "domain")
