"""Word splitting shared by the corpus operators, as Spark columns and for Python tasks."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Letters, digits and all non-ASCII characters make words; the rest of ASCII separates them.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPACES = r"[\x20\x09-\x0D]+"
_TO_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c) in string.ascii_lowercase + string.digits else 32
    for c in range(256)
)


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def plain_words(text: Column) -> Column:
    """Lower-cased runs of letters, digits and non-ASCII characters; none for null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), _SEPARATORS), "")


def spaced_words(text: Column) -> Column:
    """Lower-cased runs of anything but ASCII white space; none for null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), _SPACES), "")


def split_plain(text: bytes) -> list[bytes]:
    """``plain_words`` of UTF-8 bytes."""
    return text.translate(_TO_WORDS).split()


def annotate(
    df: DataFrame, text: str, fields: str, make: Callable[[], Callable[[list[bytes]], list]], keep: list[str]
) -> DataFrame:
    """The columns ``keep`` of ``df`` with new columns worked out from whole texts in Arrow batches.

    ``make`` is called once per task and returns a function from a batch's
    texts (UTF-8, empty for null) to one list or array per field. A kept column
    with the name of a new one is replaced by it.
    """
    new = StructType.fromDDL(fields)
    keep = [c for c in keep if c not in new.names]
    schema = StructType([df.schema[c] for c in keep] + new.fields)
    kept_text = text in keep and df.schema[text].dataType == StringType()
    read = keep.index(text) if kept_text else len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = [t or b"" for t in batch.column(read).cast(pa.binary()).to_pylist()]
            found = [x if isinstance(x, pa.Array) else pa.array(x) for x in work(texts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *found], names=schema.names)

    source = [F.col(f"`{c}`") for c in keep]
    if not kept_text:
        source.append(F.col(f"`{text}`").cast("string").alias("text to read"))
    return df.select(*source).mapInArrow(run, schema)
