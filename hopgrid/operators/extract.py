"""Apply a page reader to every page of a table, on the executors.

A reader takes a page body and returns a dict (one record), a list of dicts
(many records) or an empty list / None (no records).  An exception rejects
only that page.

``extract_records`` gives one row per record: a rejected page yields one row
with ``error`` set, and a page with no records one row with ``pos`` NULL, so
callers can tell "parsed, empty" from "missing".  ``extract_first_records``
does the same for a capture log, where a URL can have several bodies: it
parses where the log is scanned and then keeps each URL's first capture, so
that only parsed fields, never page bodies, cross the shuffle.

Page bodies travel to Python in Arrow batches, and their records leave it a
few pages at a time, so that a task never holds the records of a whole batch.
Bodies of many kilobytes are best sent in small batches: set
``spark.sql.execution.arrow.maxBytesPerBatch`` or ``maxRecordsPerBatch`` on
the session where worker memory is short.

Jobs that need pages of several kinds read them all in one pass over the log
with ``first_records_by_kind``.

A log in a few small files is read by fewer tasks than the cluster has cores.
Its pages are dealt out before they are parsed; those of a large log are not.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hopgrid.session import ship_package
from hopgrid.sources.captures import first_captures
from hopgrid.sources.files import total_bytes

_TYPES = {"string": T.StringType(), "boolean": T.BooleanType(), "int": T.IntegerType(),
          "bigint": T.LongType()}
_ARROW_TYPES = {"string": pa.string(), "boolean": pa.bool_(), "int": pa.int32(), "bigint": pa.int64()}


def record_fields(spec: str) -> T.StructType:
    """``"name type, ..."`` (types string, boolean, int, bigint) as a StructType."""
    out = []
    for item in spec.split(","):
        name, kind = item.split()
        out.append(T.StructField(name, _TYPES[kind]))
    return T.StructType(out)


def _read_page(reader: Callable, html: str | None) -> tuple[str | None, list[dict] | None]:
    """(error, records) of one page."""
    if html is None:
        return "no page body", None
    try:
        result = reader(html)
    except Exception as exc:  # a bad page must not stop the job
        return f"{type(exc).__name__}: {exc}", None
    return None, [result] if isinstance(result, dict) else list(result or [])


# Pages of one batch that are parsed before their records are handed on.
PAGES_AT_ONCE = 64

# Bytes of compressed log that are worth a task of their own.
TASK_BYTES = 32 << 20


def spread(pages: DataFrame) -> DataFrame:
    """``pages`` over all cores, where their files are too few and too small to give each core a part."""
    spark, files = pages.sparkSession, pages.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if not 0 < len(files) < cores or total_bytes(spark, files) >= cores * TASK_BYTES:
        return pages
    return pages.repartition(cores, *(c for c in ("url", "fetched_at") if c in pages.columns))


def _arrow_record(fields: T.StructType) -> pa.StructType:
    return pa.struct([(f.name, _ARROW_TYPES[f.dataType.simpleString()]) for f in fields.fields])


def _parse_pages(pages: DataFrame, reader: Callable, fields: T.StructType,
                 keep: Sequence[str], html_col: str) -> DataFrame:
    """One row per page: the ``keep`` columns, ``error`` and its ``records``."""
    ship_package(pages.sparkSession)
    record, kept = _arrow_record(fields), list(keep)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_AT_ONCE):
                part = batch.slice(start, PAGES_AT_ONCE)
                found = [_read_page(reader, body.as_py()) for body in part.column(html_col)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept),
                     pa.array([error for error, _ in found], pa.string()),
                     pa.array([records for _, records in found], pa.list_(record))],
                    names=[*kept, "error", "records"],
                )

    schema = T.StructType([*(pages.schema[c] for c in kept), T.StructField("error", T.StringType()),
                           T.StructField("records", T.ArrayType(fields))])
    return spread(pages.select(*kept, html_col)).mapInArrow(run, schema)


def _one_row_per_record(parsed: DataFrame, fields: T.StructType, keep: Sequence[str]) -> DataFrame:
    return parsed.select(*keep, "error", F.posexplode_outer("records").alias("pos", "record")).select(
        *keep, "pos", "error", *[F.col("record")[f.name].alias(f.name) for f in fields.fields])


def extract_records(
    pages: DataFrame,
    reader: Callable[[str], dict | list | None],
    fields: T.StructType | str,
    keep: Sequence[str] = ("url",),
    html_col: str = "html",
) -> DataFrame:
    """``keep`` columns + ``pos`` + ``error`` + ``fields`` for every record of every page."""
    fields = record_fields(fields) if isinstance(fields, str) else fields
    return _one_row_per_record(_parse_pages(pages, reader, fields, keep, html_col), fields, keep)


def extract_first_records(
    captures: DataFrame,
    reader: Callable[[str], dict | list | None],
    fields: T.StructType | str,
    keep: Sequence[str] = ("url", "fetched_at", "attempt"),
) -> DataFrame:
    """``extract_records`` of each URL's first capture (see ``first_captures``).

    ``keep`` must hold ``url, fetched_at, attempt``.  The few later captures
    of a URL are parsed too and then dropped, which costs far less than
    moving every body.  Pages that come with their records, from
    ``pages_of_kind``, are not parsed again.
    """
    fields = record_fields(fields) if isinstance(fields, str) else fields
    if "records" in captures.columns:
        return _one_row_per_record(captures, fields, keep)
    parsed = _parse_pages(captures, reader, fields, keep, "html")
    return _one_row_per_record(first_captures(parsed), fields, keep)


def first_records_by_kind(captures: DataFrame, readers: Mapping[str, tuple[Callable[[str], dict | list | None], str]]) -> DataFrame:
    """Each URL's first capture of each kind, read in one pass by the reader and fields that ``readers`` has for its ``kind``.

    ``url, kind, fetched_at, attempt, error`` and a column of records for each
    kind.  Stored by ``kind``, it gives each job only the pages it asks for
    (``pages_of_kind``).
    """
    ship_package(captures.sparkSession)
    keep = ["url", "kind", "fetched_at", "attempt"]
    fields = {kind: record_fields(spec) for kind, (_, spec) in readers.items()}
    lists = {kind: pa.list_(_arrow_record(of_kind)) for kind, of_kind in fields.items()}

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_AT_ONCE):
                part = batch.slice(start, PAGES_AT_ONCE)
                kinds = part.column("kind").to_pylist()
                found = [_read_page(readers[kind][0], body.as_py()) for kind, body in zip(kinds, part.column("html"), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in keep),
                     pa.array([error for error, _ in found], pa.string()),
                     *(pa.array([records if kind == own else None for own, (_, records) in zip(kinds, found, strict=True)], of_kind)
                       for kind, of_kind in lists.items())],
                    names=[*keep, "error", *(f"{kind}_records" for kind in lists)],
                )

    schema = T.StructType([*(captures.schema[c] for c in keep), T.StructField("error", T.StringType()),
                           *(T.StructField(f"{kind}_records", T.ArrayType(of_kind)) for kind, of_kind in fields.items())])
    return first_captures(spread(captures.select(*keep, "html")).mapInArrow(run, schema), "kind")


def pages_of_kind(read: DataFrame, kind: str) -> DataFrame:
    """The pages of one kind from ``first_records_by_kind``, with their ``records``."""
    return read.filter(F.col("kind") == kind).select("url", "fetched_at", "attempt", "error", F.col(f"{kind}_records").alias("records"))


def register_page_reader(spark, name: str, reader: Callable[[str], dict | list | None],
                         fields: T.StructType | str):
    """Register ``reader`` as a SQL table function ``name(html)``.

    From SQL, ``SELECT c.url, r.* FROM captures c, LATERAL name(c.html) r``
    gives ``pos, error`` and the reader's fields with the same one / many /
    none / error rules as ``extract_records``.  It runs as an Arrow-optimised
    Python UDTF; jobs written with the DataFrame API use ``extract_records``.
    """
    from pyspark.sql.functions import udtf

    ship_package(spark)
    if isinstance(fields, str):
        fields = record_fields(fields)
    names = [f.name for f in fields.fields]
    out = T.StructType([T.StructField("pos", T.IntegerType()), T.StructField("error", T.StringType()),
                        *fields.fields])

    class PageReader:
        def eval(self, html):
            error, records = _read_page(reader, html)
            if not records:
                yield (None, error, *([None] * len(names)))
            for pos, rec in enumerate(records or []):
                yield (pos, None, *[rec.get(n) for n in names])

    fn = udtf(PageReader, returnType=out, useArrow=True)
    spark.udtf.register(name, fn)
    return fn
