"""Build small input tables for tests. All posts, payloads, authors and addresses are synthetic."""

import json
import uuid
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from advertide.sources.tables import SCHEMAS, table_path

ADVERT_TEXT = "Hiring a Python person"

_START = datetime(2025, 3, 27, 6, tzinfo=UTC)


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a timestamp relative to the test data's base time, Thursday 2025-03-27 06:00 UTC."""
    return _START + timedelta(minutes=minutes, **timedelta_kwargs)


def format_timestamp(timestamp: datetime) -> str:
    return timestamp.isoformat(timespec="milliseconds").replace("+00:00", "Z")


def make_post(
    post_id: int,
    text: str | None = ADVERT_TEXT,
    author_id: int | None = 1,
    created_at: datetime | None = _START,
    tags: Iterable[str | None] = (),
    links: Iterable[str | None] = (),
    point: Sequence[float | None] | None = None,
    **overrides: object,
) -> dict:
    return {
        "post_id": post_id,
        "author_id": author_id,
        "created_at": created_at,
        "text": text,
        "lang": "en",
        "source": "web",
        "entities": {
            "hashtags": [{"tag": tag} for tag in tags],
            "urls": [{"url": link} for link in links],
        },
        "geo": None if point is None else {"coordinates": {"coordinates": point}},
        **overrides,
    }


def payload(
    text: str | None = ADVERT_TEXT,
    created: datetime | str | None = _START,
    rules: Iterable[str | None] = (),
    **overrides: object,
) -> str:
    created_at = format_timestamp(created) if isinstance(created, datetime) else created
    data = {
        "id": "1",
        "text": text,
        "author_id": "1",
        "created_at": created_at,
        **overrides,
    }
    return json.dumps(
        {"data": data, "matching_rules": [{"id": rule_id} for rule_id in rules]}
    )


def records(
    values: Iterable[str | None],
    msg_time: datetime = _START,
    partition: int = 0,
    first: int = 0,
) -> list[dict]:
    """Build topic records with consecutive offsets starting at ``first``."""
    return [
        {
            "msg_offset": offset,
            "msg_partition": partition,
            "topic": "job-posts",
            "msg_value": None if value is None else value.encode(),
            "msg_time": msg_time,
            "msg_time_type": 0,
        }
        for offset, value in enumerate(values, first)
    ]


def label(
    post_id: int, is_job_ad: bool | None, family: str | None = None, **overrides
) -> dict:
    label_fields = {"post_id": post_id, "is_job_ad": is_job_ad, "job_family": family}
    return {"label_id": post_id, "labeled_at": _START, **label_fields, **overrides}


def _make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def frame(spark: SparkSession, schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Create a DataFrame; ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(_make_arrow_table(schema, rows))


def add_rows(
    data_dir: Path | str, table_name: str, rows: Iterable[dict | tuple]
) -> None:
    """Atomically add a file to an input table, so a running stream never sees a partial write."""
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(table_name, rows), table_dir / "_draft")
    (table_dir / "_draft").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_tables(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all input tables to ``data_dir``; tables that are not given are empty."""
    for table_name in SCHEMAS:
        add_rows(data_dir, table_name, tables.get(table_name, ()))
    return str(data_dir)
