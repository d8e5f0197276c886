"""What changed on the site between two times, for databases that are loaded from exports.

A page's state at a time is the profile in its latest capture until then.  A
capture with status 404 ends it; other failed captures change nothing.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from hopgrid.functions.urls import collapse_slashes
from hopgrid.operators import entities as E
from hopgrid.plans.database import read_table
from hopgrid.session import materialize
from hopgrid.sources import manifest
from hopgrid.sources.captures import captures_over_time

# How the pages of each kind are read, and the columns of their profiles, the URL first.
KINDS = {
    "beer": (E.parsed_beer_captures, E.beer_fields, E.BEER_COLUMNS),
    "brewery": (E.parsed_brewery_captures, E.brewery_fields, E.BREWERY_COLUMNS),
    "user": (E.parsed_member_captures, E.member_fields, E.USER_COLUMNS),
}


def _states(captures: DataFrame, kind: str, since: Column, until: Column | None) -> DataFrame:
    """``url, old, new``: each page's profile at both times, NULL where it had none."""
    parse, fields, columns = KINDS[kind]
    order = ("attempt", "captured_url")
    profiles = fields(parse(captures_over_time(captures, kind), "captured_url"), *(c for c in order if kind != "beer" or c != "attempt"))
    found = profiles.select(F.col(columns[0]).alias("url"), "fetched_at", *order, F.struct(*columns[1:]).alias("profile"))
    missing = captures.filter((F.col("status") == 404) & (F.col("kind") == kind)).select(
        collapse_slashes(F.col("url")).alias("url"), "fetched_at", "attempt", F.col("url").alias("captured_url"),
        F.lit(None).cast(found.schema["profile"].dataType).alias("profile"))
    log = found.unionByName(missing)
    if until is not None:
        log = log.filter(F.col("fetched_at") <= until)
    at_once = log.groupBy("url", "fetched_at").agg(F.min_by("profile", F.struct(*order)).alias("profile"))
    return at_once.groupBy("url").agg(
        F.max_by("profile", F.when(F.col("fetched_at") <= since, F.col("fetched_at"))).alias("old"),
        F.max_by("profile", "fetched_at").alias("new"))


def _compared(states: DataFrame) -> DataFrame:
    """``url, change, changed_fields, new`` of the pages whose two states differ."""

    def value(state: str, field) -> Column:
        held = F.col(state)[field.name]
        return F.array_sort(F.map_entries(held)) if isinstance(field.dataType, MapType) else held

    differing = [F.when(~value("old", f).eqNullSafe(value("new", f)), F.lit(f.name)) for f in states.schema["new"].dataType.fields]
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    names = F.when(both, F.array_compact(F.array(*differing))).otherwise(F.array().cast("array<string>"))
    change = (
        F.when(F.col("old").isNull() & F.col("new").isNotNull(), "new")
        .when(F.col("old").isNotNull() & F.col("new").isNull(), "gone")
        .when(F.size("changed_fields") > 0, "changed")
    )
    return states.withColumn("changed_fields", names).withColumn("change", change).filter("change is not null").select(
        "url", "change", "changed_fields", "new")


def export_changes(captures: DataFrame, folder: str, since: datetime, until: datetime | None = None) -> DataFrame:
    """Write what is new, changed or gone at ``until`` (by default: now) against ``since``; returns the list of changes.

    Below ``folder`` a run writes the table ``changes`` (``kind, url, change,
    changed_fields``) and, for each kind of page, ``beer``, ``brewery`` and
    ``user`` with the whole profiles that are new or changed.  They become
    visible together, and ``read_export`` reads them.  A run that fails leaves
    the export before it as it was, and no run deletes an earlier one.
    Captures at exactly ``since`` or ``until`` count for that time.  Neither
    repeated rows nor the order of arrival matter.
    """
    if until is not None and until < since:
        raise ValueError("until is before since")
    spark = captures.sparkSession
    before, _ = manifest.latest(spark, folder)
    moment = lambda time: F.lit(time.isoformat(" ")).cast("timestamp_ntz")
    run, changes = f"run-{uuid.uuid4().hex[:12]}", None
    for kind, (_, _, columns) in KINDS.items():
        compared = materialize(_compared(_states(captures, kind, moment(since), moment(until) if until else None)))
        profiles = compared.filter("change <> 'gone'").select(F.col("url").alias(columns[0]), "new.*")
        profiles.write.mode("errorifexists").parquet(f"{folder}/{run}/{kind}")
        found = compared.select(F.lit(kind).alias("kind"), "url", "change", "changed_fields")
        changes = found if changes is None else changes.unionByName(found)
    changes.write.mode("errorifexists").parquet(f"{folder}/{run}/changes")
    manifest.publish(spark, folder, {"run": run}, after=before)
    return read_export(spark, folder, "changes")


#: Reads a table of the last whole export: ``changes``, ``beer``, ``brewery`` or ``user``.
read_export = read_table
