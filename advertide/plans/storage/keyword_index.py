"""An inverted index from keyword to messages, partitioned by keyword."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.scores import split_keywords
from advertide.operators.messages import drop_nulls, parse_records
from advertide.operators.scoring import with_scores
from advertide.sinks.versioned import VersionedTable
from advertide.sources.tables import RECORD_KEY, read_records
from advertide.workspace import resolve_job_folder

_SCHEMA = (
    "msg_partition int, msg_offset bigint, keyword string, keyword_no int, id string, "
    "createddatetimeutc timestamp, confidence float"
)


def get_index_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, f"{folder}/keyword_index", _SCHEMA, ["keyword"])


def write_index(records: DataFrame, table: VersionedTable) -> None:
    """Rebuild the index. Rebalancing splits skewed keywords and limits small files for rare ones."""
    scored_df = with_scores(
        drop_nulls(parse_records(records, "id", "text", "event_time"), "text")
    )
    index_df = scored_df.select(
        *RECORD_KEY,
        F.posexplode(split_keywords(scored_df.keywords)).alias("keyword_no", "keyword"),
        "id",
        scored_df.event_time.alias("createddatetimeutc"),
        "confidence",
    )
    table.replace(index_df.hint("rebalance", "keyword"), "index")


def read_index(table: VersionedTable, keyword: str | None = None) -> DataFrame:
    """Read the full index or one keyword's partition. ``''`` selects messages with no keywords.

    Spark stores an empty partition value as null, so nulls are converted back to ``''``.
    """
    index_df = table.read()
    if keyword is not None:
        index_df = index_df.filter(index_df.keyword.eqNullSafe(keyword or None))
    return index_df.fillna({"keyword": ""})


@job
def keyword_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per message and keyword, so lookups avoid scanning the message text.

    A message without keywords is stored under ``''``.
    """
    table = get_index_table(spark, resolve_job_folder(spark, "keyword_index", out_dir))
    write_index(read_records(spark, data_dir), table)
    return read_index(table)
