"""Daily ZIP archives stored as files: integrity audit and CSV extraction.

Archives arrive as one row per file (path, content). Decompression is the
only step that needs Python: it runs per partition in ``mapInPandas``,
streams each member in chunks and emits text fields; all typing (numbers,
timestamps) happens afterwards in Spark expressions.
"""

from __future__ import annotations

import csv
import io
import tempfile
import zipfile
from collections.abc import Iterator
from itertools import islice
from typing import IO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakeline.schemas import CSV_HEADER, REPORT_FIELDS, struct
from wakeline.session import ship_package

AUDIT_SCHEMA = struct(
    "path string, is_zip boolean, crc_ok boolean, csv_members int, declared_bytes bigint, "
    "valid boolean, cause string"
)
_TEXT_SCHEMA = struct(", ".join(f"{n} string" for n, _, _ in REPORT_FIELDS) + ", source_file string")
_CHUNK = 1 << 20
_BATCH_ROWS = 50_000
_IN_MEMORY = 64 << 20  # larger members wait on the task's own disk


def _csv_members(zf: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    out = []
    for info in zf.infolist():
        parts = info.filename.split("/")
        if info.is_dir() or "__MACOSX" in parts[:-1]:
            continue
        if parts[-1].lower().endswith(".csv"):
            out.append(info)
    return out


def _unpacked(zf: zipfile.ZipFile, info: zipfile.ZipInfo, out: IO[bytes] | None) -> bool:
    """Decompresses a whole member, into ``out`` if given; whether its CRC and length are as declared."""
    try:
        size = 0
        with zf.open(info) as member:
            while chunk := member.read(_CHUNK):
                size += len(chunk)
                if out:
                    out.write(chunk)
        return size == info.file_size
    except Exception:  # corrupt data, bad CRC, truncated stream
        return False


def audit_one(path: str, content: bytes, out: IO[bytes] | None = None) -> dict:
    """The audit of one archive. Its only CSV member goes to ``out`` on the way and may be used if the archive is valid."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        infos = zf.infolist()
    except Exception:  # not a ZIP: the central directory does not parse
        return dict(path=path, is_zip=False, crc_ok=None, csv_members=None, declared_bytes=None,
                    valid=False, cause="not_zip")
    members = _csv_members(zf)
    n = len(members)
    crc_ok = all([_unpacked(zf, i, out if n == 1 and i is members[0] else None) for i in infos if not i.is_dir()])
    cause = None if crc_ok and n == 1 else (
        "bad_crc" if not crc_ok else ("no_csv" if n == 0 else "many_csv")
    )
    return dict(
        path=path, is_zip=True, crc_ok=crc_ok, csv_members=n,
        declared_bytes=members[0].file_size if n == 1 else None,
        valid=cause is None, cause=cause,
    )


def _audit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = [audit_one(p, bytes(c)) for p, c in zip(pdf["path"], pdf["content"])]
        yield pd.DataFrame(rows, columns=AUDIT_SCHEMA.fieldNames())


def audit_archives(archives: DataFrame) -> DataFrame:
    """One row per archive: ZIP readable, CRCs pass, exactly one CSV member."""
    ship_package(archives.sparkSession)
    return archives.select("path", "content").mapInPandas(_audit_batches, AUDIT_SCHEMA)


def _rows_of(path: str, content: bytes) -> Iterator[pd.DataFrame]:
    """The member's rows as text. They wait in a spooled file until all checks have passed, so it is decompressed once."""
    with tempfile.SpooledTemporaryFile(max_size=_IN_MEMORY) as member:
        if not audit_one(path, content, member)["valid"]:
            return
        member.seek(0)
        reader = csv.reader(io.TextIOWrapper(member, encoding="utf-8", errors="replace", newline=""))
        header = next(reader, None)
        if header is None:
            return
        pos = {h.strip().lower(): n for n, h in enumerate(header)}
        order = [pos.get(h.lower(), n) for n, h in enumerate(CSV_HEADER)]
        while part := list(islice(reader, _BATCH_ROWS)):
            rows = [[rec[i] if i < len(rec) else None for i in order] + [path] for rec in part]
            yield pd.DataFrame(rows, columns=_TEXT_SCHEMA.fieldNames())


def _unpack_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for p, c in zip(pdf["path"], pdf["content"]):
            yield from _rows_of(p, bytes(c))


def rejected_archives(archives: DataFrame) -> DataFrame:
    """Archives that give no rows, with the cause; an empty CSV member is one too."""
    causes = audit_archives(archives).select(
        "path", F.when(~F.col("valid"), F.col("cause")).when(F.col("declared_bytes") == 0, "empty_csv").alias("cause")
    )
    return archives.select("path", "modification_time", "length").join(causes.where("cause is not null"), "path")


def _member_fields(archives: DataFrame) -> DataFrame:
    ship_package(archives.sparkSession)
    return archives.select("path", "content").mapInPandas(_unpack_batches, _TEXT_SCHEMA)


def _typed(name: str, dtype: T.DataType) -> Column:
    """The field's value; null where it is empty or isn't written as its type."""
    text = F.trim(name)
    if name == "base_date_time":
        return F.try_to_timestamp(F.when(text != "", text), F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    if dtype == T.StringType():
        return F.when(text != "", F.col(name))
    if dtype == T.DoubleType():  # a cast alone would take 12.5f
        text = F.when(~F.lower(text).rlike("[0-9.][df]$"), text)
    return text.try_cast(dtype)


def typed_reports(fields: DataFrame) -> DataFrame:
    return fields.select(*[_typed(n, t).alias(n) for n, t, _ in REPORT_FIELDS], "source_file")


def unpack_archives(archives: DataFrame) -> DataFrame:
    """Typed position rows from the CSV member of each valid, non-empty archive.

    Fields that are empty or do not parse to their type become null; the row stays.
    """
    return typed_reports(_member_fields(archives))


_CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def land_members(archives: DataFrame, landing: str) -> None:
    """Write the CSV members of all valid archives to a landing folder, each line with its archive's path."""
    _member_fields(archives).write.mode("append").options(**_CSV, maxRecordsPerFile=1_000_000).csv(landing)


def read_landed(spark: SparkSession, landing: str) -> DataFrame:
    """The landed lines of all days in one batch, as text; ``typed_reports`` types them."""
    return spark.read.schema(_TEXT_SCHEMA).options(**_CSV, multiLine=True).csv(landing)


def stream_landed(spark: SparkSession, landing: str) -> DataFrame:
    """The same lines as a stream, for jobs that take up each file once."""
    return spark.readStream.schema(_TEXT_SCHEMA).options(**_CSV, multiLine=True).csv(landing)


def parse_losses(fields: DataFrame) -> DataFrame:
    """Per typed column: filled fields, those that no value of the type can be read from, files with any, an example."""
    typed = {n: t for n, t, _ in REPORT_FIELDS if t != T.StringType()}
    per_file, total = [], []
    for name, dtype in typed.items():
        filled = F.col(name) != ""
        lost = filled & _typed(name, dtype).isNull()
        per_file += [
            F.count_if(filled).alias(f"{name}_filled"), F.count_if(lost).alias(f"{name}_lost"),
            F.min(F.when(lost, F.col(name))).alias(f"{name}_example"),
        ]
        total.append(F.struct(
            F.lit(name).alias("column_name"),
            F.coalesce(F.sum(f"{name}_filled"), F.lit(0)).alias("n_filled"),
            F.coalesce(F.sum(f"{name}_lost"), F.lit(0)).alias("n_lost"),
            F.count_if(F.col(f"{name}_lost") > 0).alias("n_files"),
            F.min(f"{name}_example").alias("example"),
        ).alias(name))
    return fields.groupBy("source_file").agg(*per_file).agg(*total).select(F.inline(F.array(*typed)))
