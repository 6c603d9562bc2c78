"""Merge each topic record into a versioned table exactly once, however redeliveries are batched.

Before each commit, its offsets are written as bitmaps under the commit's label. A bitmap is valid
only once the table has that label, which keeps the two consistent. Labels encode the ``msg_time``
date range of their records, so a batch is deduplicated only against bitmaps that overlap its dates.
"""

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertide.functions.times import to_utc_date
from advertide.operators.sizing import prepare_lookup_table
from advertide.sinks.versioned import VersionedTable
from advertide.workspace import staged

_LABEL_PATTERN = re.compile(r"([\d-]+)_to_([\d-]+)_\w+")
_BITMAP_KEY = ["msg_partition", "offset_word"]


def merge_batch_idempotently(
    table: VersionedTable,
    batch_df: DataFrame,
    merge_fn: Callable[[DataFrame, str], None],
) -> None:
    """Call ``merge_fn`` with the rows not yet merged into the table and a label for the commit.

    Each row must be a record with ``msg_time`` and ``RECORD_KEY``. The batch is computed once.
    """
    df = staged(batch_df).withColumns(
        {
            "offset_word": F.shiftright("msg_offset", 6),
            "offset_bit": F.expr("shiftleft(1L, int(msg_offset & 63))"),
        }
    )
    msg_date = to_utc_date(df.msg_time).cast("string")
    duplicate_flags_df = df.groupBy(*_BITMAP_KEY, msg_date.alias("day")).agg(
        (F.count("*") > F.bit_count(F.bit_or("offset_bit"))).alias("repeats")
    )
    min_date, max_date, has_duplicates = duplicate_flags_df.select(
        F.min("day"), F.max("day"), F.bool_or("repeats")
    ).first()
    if min_date is None:
        return
    if has_duplicates:
        df = df.distinct()

    label_matches = filter(None, map(_LABEL_PATTERN.fullmatch, table.labels()))
    if overlapping_labels := [
        match[0]
        for match in label_matches
        if match[1] <= max_date and min_date <= match[2]
    ]:
        bitmap_paths = (f"{table.path}/offsets/{label}" for label in overlapping_labels)
        committed_offsets_df = prepare_lookup_table(
            _merge_offset_bitmaps(df.sparkSession.read.parquet(*bitmap_paths), "taken")
        )
        df = df.join(committed_offsets_df, _BITMAP_KEY, "left").filter(
            "offset_bit & coalesce(taken, 0) = 0"
        )
        if df.isEmpty():
            return

    label = f"{min_date}_to_{max_date}_{uuid.uuid4().hex}"
    _merge_offset_bitmaps(df, "offset_bit").write.parquet(
        f"{table.path}/offsets/{label}"
    )
    merge_fn(df.select(batch_df.columns), label)


def _merge_offset_bitmaps(df: DataFrame, bitmap_col: str) -> DataFrame:
    return df.groupBy(_BITMAP_KEY).agg(F.bit_or(bitmap_col).alias("taken"))
