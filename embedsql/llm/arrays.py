"""Arrow helpers shared by the operators that work on batches of text."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embedsql.runtime import checkpoint_dir

SLICE_BYTES = 8 << 20


def sliced(batches: Iterator[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``slice_bytes`` of text; one longer
    text makes a slice of its own."""
    for batch in batches:
        texts = batch.column(column)
        start = size = 0
        for i in range(batch.num_rows):
            n = len(texts[i].as_buffer() or b"") if texts[i].is_valid else 0
            if size and size + n > slice_bytes:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n
        if batch.num_rows > start:
            yield batch.slice(start)


def map_slices(
    docs: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``function`` to slices of bounded text size, where the rows lie."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches, column, slice_bytes):
            yield function(part)

    return docs.mapInArrow(run, schema)


def documents(docs: DataFrame) -> DataFrame:
    """doc_id and text alone; a null text counts as empty."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.
    This cuts the lineage; a lost executor does not repeat the work."""
    spark: SparkSession = df.sparkSession
    path = f"{checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of the lower-cased texts, and where each
    text starts. Words are runs without ASCII white space."""
    split = pc.split_pattern_regex(pc.utf8_lower(texts), r"[ \t-\r]+")
    coded = pc.dictionary_encode(split.flatten())
    names = np.array(coded.dictionary.to_pylist(), object)
    at = coded.indices.to_numpy()
    full = (names != "")[at]
    starts = np.r_[0, np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))]
    return pd.util.hash_array(names, categorize=False)[at[full]], np.r_[0, np.cumsum(full)][starts]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x9FB21C651E98DF25)
    return x ^ x >> np.uint64(28)
