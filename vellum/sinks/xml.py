"""Writing harvest records back out as gzipped XML files."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def _in_root(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of a file between the tags of its root element, each a row of its own."""
    yield pa.RecordBatch.from_pydict({"value": ["<records>"]})
    for batch in batches:
        yield batch.rename_columns(["value"])
    yield pa.RecordBatch.from_pydict({"value": ["</records>"]})


def write_records_xml(records: DataFrame, path: str, records_per_file: int = 5000) -> None:
    """Writes records as gzipped XML documents, each a ``<records>`` root holding ``<record>`` rows.

    The records keep their original text.  Each partition becomes one file, written row by row, so no
    task holds a whole file; the record count is spread over ``ceil(n / records_per_file)`` partitions.
    """
    n = records.count()
    parts = max(1, math.ceil(n / records_per_file))
    rows = records.select("xml").repartition(parts).mapInArrow(_in_root, "value string")
    rows.write.mode("error").option("compression", "gzip").text(path)
