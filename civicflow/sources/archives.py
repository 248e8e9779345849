"""Delimited members inside ZIP archives (nested archives included), and tolerant scans.

Archives are listed with Spark's ``binaryFile`` source and opened inside tasks by
``mapInArrow``: one task per archive, members streamed row by row with the standard
library and emitted in bounded Arrow batches. Each emitted row keeps its archive, member,
header and values, so files with different headers can be conformed afterwards in Spark.
"""

from __future__ import annotations

import csv
import fnmatch
import io
import zipfile
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_SCHEMA = "archive string, member string, line long, header array<string>, fields array<string>"
BATCH_ROWS = 10_000
SKIPPED_PARTS = ("__MACOSX/",)


def _members(archive: zipfile.ZipFile, glob: str, prefix: str = "") -> Iterator[tuple[str, zipfile.ZipInfo, zipfile.ZipFile]]:
    for info in archive.infolist():
        name = info.filename
        if info.is_dir() or any(part in name for part in SKIPPED_PARTS) or name.split("/")[-1].startswith("._"):
            continue
        if name.lower().endswith(".zip"):
            with zipfile.ZipFile(io.BytesIO(archive.read(name))) as inner:
                yield from _members(inner, glob, prefix + name + "!")
        elif fnmatch.fnmatch(name.split("/")[-1].lower(), glob.lower()):
            yield prefix + name, info, archive


def _rows_of_archive(path: str, content: bytes, glob: str, sep: str) -> Iterator[tuple]:
    with zipfile.ZipFile(io.BytesIO(content)) as outer:
        seen: set[tuple[str, int, int]] = set()
        for member, info, owner in _members(outer, glob):
            same = member.split("!")[-1].split("/")[-1], info.file_size, info.CRC
            if same in seen:  # the same file copied into a second folder
                continue
            seen.add(same)
            with owner.open(member.split("!")[-1]) as raw:
                reader = csv.reader(io.TextIOWrapper(raw, encoding="utf-8", errors="replace", newline=""), delimiter=sep)
                header = next(reader, None)
                if header is None:
                    continue
                for i, fields in enumerate(reader, 1):
                    yield path, member, i, header, fields


def _archive_batches(glob: str, sep: str):
    fields = [pa.field("archive", pa.string()), pa.field("member", pa.string()), pa.field("line", pa.int64()),
              pa.field("header", pa.list_(pa.string())), pa.field("fields", pa.list_(pa.string()))]
    schema = pa.schema(fields)

    def run(batches):
        buf: list[tuple] = []
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                for row in _rows_of_archive(path, content, glob, sep):
                    buf.append(row)
                    if len(buf) >= BATCH_ROWS:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*buf)], schema=schema)
                        buf = []
        if buf:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*buf)], schema=schema)
    return run


def scan_zipped_rows(spark: SparkSession, path: str, member_glob: str = "*.csv", sep: str = ",") -> DataFrame:
    """Rows of every delimited member of every archive under ``path`` with their header."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").option(
        "recursiveFileLookup", "true").load(path).select("path", "content")
    return files.mapInArrow(_archive_batches(member_glob, sep), ROW_SCHEMA)


def rows_to_columns(rows: DataFrame, columns: Sequence[str], aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Pick ``columns`` from each row by its own header (case-insensitive, after aliases).

    Files with reordered or extra columns line up by name; a column that a file or a short row
    lacks is null.
    """
    aliases = {k.lower(): v.lower() for k, v in (aliases or {}).items()}
    names = F.transform("header", lambda h: F.lower(F.trim(h)))
    if aliases:
        lookup = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
        names = F.transform(names, lambda h: F.coalesce(F.try_element_at(lookup, h), h))
    m = F.map_from_entries(F.arrays_zip(names, F.slice("fields", 1, F.size("header"))))
    return rows.select("archive", "member", "line",
                       *[F.try_element_at(m, F.lit(c.lower())).alias(c) for c in columns])


def scan_tolerant(spark: SparkSession, paths, types: Mapping[str, str], sep: str = ",", max_bad: int = 1000,
                  multiline: bool = True) -> tuple[DataFrame, DataFrame]:
    """Typed rows and rejected rows of delimited files; fail when rejected rows exceed ``max_bad``.

    Quoted newlines are allowed. A row is bad when a present value does not fit its declared
    type; short and long rows are not bad by themselves (missing fields are null, extra
    fields are ignored).
    """
    raw = (spark.read.option("header", "true").option("sep", sep).option("multiLine", str(multiline).lower())
           .option("quote", '"').option("escape", '"').option("inferSchema", "false").csv(paths))
    by_lower = {c.lower(): c for c in raw.columns}
    typed_cols, bad = [], F.lit(False)
    for name, t in types.items():
        src = by_lower.get(name.lower())
        v = F.trim(F.col(f"`{src}`")) if src else F.lit(None).cast("string")
        cast = v.try_cast(t)
        bad = bad | (v.isNotNull() & (v != "") & cast.isNull())
        typed_cols.append(cast.alias(name))
    tagged = raw.withColumn("_bad", bad)
    rejected = tagged.filter("_bad").drop("_bad")
    count = rejected.count()
    if count > max_bad:
        raise RuntimeError(f"{count} rows do not fit their declared types (budget {max_bad})")
    return tagged.filter(~F.col("_bad")).select(*typed_cols), rejected
