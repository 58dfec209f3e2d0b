"""Shared pieces of the text operators: words, Arrow batches, bounded training samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedstar.session import reliable_checkpoint

# Rows that one Arrow batch hands to Python.  Texts can be long, so batches
# are kept well below Spark's default of 10,000 rows.
BATCH_ROWS = 500

PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_CONTROL_TO_SPACE = bytes(32 if c < 33 else c for c in range(256))


def plain_text(text: bytes, without: bytes = PUNCTUATION) -> bytes:
    """Lower-case the text and remove some ASCII characters; white space becomes blanks."""
    return text.decode("utf-8", "replace").lower().encode().translate(_CONTROL_TO_SPACE, without)


def letters_only(text: bytes) -> bytes:
    """Lower-case the text and remove ASCII digits and punctuation; white space becomes blanks."""
    return plain_text(text, PUNCTUATION + b"0123456789")


def map_texts(docs: DataFrame, compute: Callable[[list[bytes]], list], columns: str) -> DataFrame:
    """Run ``compute`` on the texts of every Arrow batch, next to the rows' ids.

    ``compute`` takes the UTF-8 texts of a batch (NULL as empty) and returns
    one sequence per column of the schema string ``columns``.  Only ``doc_id``
    and ``text`` are read, so other columns of ``docs`` cannot clash.
    """
    limit_batches(docs.sparkSession)
    rows = docs.select("doc_id", F.col("text").cast("binary"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    fields = [c.strip().split(" ")[0] for c in columns.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = compute([t or b"" for t in batch.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, out)], ["doc_id", *fields])

    return rows.mapInArrow(run, f"doc_id {id_type}, {columns}")


def limit_batches(spark: SparkSession) -> None:
    """Keep the rows per Arrow batch at ``BATCH_ROWS`` or fewer in this session."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, str(BATCH_ROWS))


def fold_of(id_column: str, folds: int) -> Column:
    """The fold of a row, from the CRC-32 of its id as text; a NULL id counts as an empty text."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % F.lit(folds)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int, max_chars: int) -> DataFrame:
    """Texts of ``docs`` with their label, the other column of ``labels``, joined on ``doc_id``, within fixed bounds.

    At most ``max_rows`` ids are chosen, by hash, and of their texts at most
    ``max_chars`` characters are kept.  Texts longer than a fiftieth of that are
    left out, so that single ones cannot fill the sample.  An id that repeats
    counts once, with one of its texts, and not at all if its labels differ.
    """
    label = next(c for c in labels.columns if c != "doc_id")
    single = labels.groupBy("doc_id").agg(F.min(label).alias(label), F.max(label).alias("_other"))
    chosen = single.where(F.col(label) == F.col("_other")).drop("_other")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    fitting = docs.select("doc_id", "text").where(F.coalesce(F.length("text"), F.lit(0)) <= max_chars // 50)
    rows = fitting.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(
        F.first(label).alias(label), F.min("text").alias("text")
    )
    rows = reliable_checkpoint(rows)
    order = Window.orderBy(F.xxhash64("doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    sizes = rows.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("_chars"))
    within = sizes.withColumn("_upto", F.sum("_chars").over(order)).where(F.col("_upto") <= max_chars)
    return rows.join(F.broadcast(within.select("doc_id")), "doc_id", "left_semi")
