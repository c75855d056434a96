"""CSV files as tills export them, read from a table of whole files.

Each row is one delivered file.  Spark deals the files out; within a task the
standard CSV parser splits a file into records, because a quoted field may hold
line breaks.  Values are bound to columns by the names in the file's own header.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.sources.feed import REQUIRED_HEADERS

#: Record 0 of a file is its header, which alone has ``header``; ``values`` follow ``REQUIRED_HEADERS``.
RECORD_SCHEMA = ("source_file string, arrived_at timestamp_ntz, source_record long, n_fields int, n_header int, "
                 "header array<string>, values array<string>")
_RECORDS_AT_A_TIME = 5000


def parse_file(content: str | None) -> Iterator[list[str]]:
    """The records of a CSV file, empty lines left out.

    LF and CR LF end a record.  A carriage return alone is text; the parser would end a record
    there, so a character that the file doesn't have stands in for it.
    """
    csv.field_size_limit(1 << 30)
    content = content or ""
    stand_in = next(chr(c) for c in range(0xE000, 0x110000) if chr(c) not in content)
    lines = io.StringIO(re.sub("\r(?!\n)", stand_in, content), newline="\n")
    return ([field.replace(stand_in, "\r") for field in record] for record in csv.reader(lines) if record)


def csv_records(landed: DataFrame) -> DataFrame:
    """All records of all deliveries of ``landed`` (``source_file``, ``arrived_at``, ``content``).

    A field beyond the end of a short record is NULL, and so is one whose name the
    header lacks.  A file without any record has an empty header.
    """
    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                name, arrived, content = (batch.column(c)[i] for c in ("source_file", "arrived_at", "content"))
                parsed = parse_file(content.as_py())
                header = next(parsed, [])
                places = [header.index(h) if h in header else len(header) for h in REQUIRED_HEADERS]
                rows = [(0, len(header), header, None)]
                for number, record in enumerate(parsed, 1):
                    values = [record[p] if p < min(len(record), len(header)) else None for p in places]
                    rows.append((number, len(record), None, values))
                    if len(rows) == _RECORDS_AT_A_TIME:
                        yield _batch(name, arrived, len(header), rows)
                        rows = []
                if rows:
                    yield _batch(name, arrived, len(header), rows)

    return landed.select("source_file", "arrived_at", "content").mapInArrow(records, RECORD_SCHEMA)


def _batch(name: pa.Scalar, arrived: pa.Scalar, n_header: int, rows: list[tuple]) -> pa.RecordBatch:
    number, n_fields, header, values = zip(*rows)
    texts = pa.list_(pa.string())
    return pa.RecordBatch.from_arrays(
        [pa.repeat(name, len(rows)), pa.repeat(arrived, len(rows)), pa.array(number, pa.int64()), pa.array(n_fields, pa.int32()),
         pa.array([n_header] * len(rows), pa.int32()), pa.array(header, texts), pa.array(values, texts)],
        ["source_file", "arrived_at", "source_record", "n_fields", "n_header", "header", "values"])


def file_status(records: DataFrame) -> DataFrame:
    """Each delivery with ``status``: accepted, rejected_missing_columns or repeated_delivery."""
    headers = records.where("source_record = 0").select("source_file", "arrived_at", F.array_sort(
        F.array_except(F.array(*[F.lit(h) for h in REQUIRED_HEADERS]), "header")).alias("missing_columns"))
    first = headers.groupBy(F.col("source_file").alias("_file")).agg(F.min("arrived_at").alias("_first"))
    status = (F.when(F.col("arrived_at") > F.col("_first"), "repeated_delivery")
              .when(F.size("missing_columns") > 0, "rejected_missing_columns").otherwise("accepted"))
    return headers.join(first, F.col("source_file") == F.col("_file")).select(
        "source_file", "arrived_at", "missing_columns", status.alias("status"))
