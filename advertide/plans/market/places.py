"""Geographic distribution of adverts on a quarter-degree grid of at most about a million cells."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.entities import CELLS_PER_DEGREE, to_grid_cell
from advertide.operators.components import connected_components
from advertide.operators.messages import drop_nulls
from advertide.operators.posts import deduplicate_posts
from advertide.operators.scoring import (
    filter_adverts_with_topics,
    count_adverts,
    filter_likely_adverts,
    explode_topics,
)
from advertide.operators.sizing import prepare_lookup_table
from advertide.sources.tables import read_posts
from advertide.workspace import staged

# Cell ids are column-major, with gaps between columns so that neighbour offsets never wrap around.
_GRID_COLUMN_STRIDE = 360 * CELLS_PER_DEGREE
_FORWARD_NEIGHBOUR_OFFSETS = [
    1,
    _GRID_COLUMN_STRIDE - 1,
    _GRID_COLUMN_STRIDE,
    _GRID_COLUMN_STRIDE + 1,
]


def _assign_grid_cells(posts: DataFrame) -> DataFrame:
    return drop_nulls(posts.withColumn("cell", to_grid_cell(posts.geo)), "cell")


def compute_topic_concentration(posts: DataFrame) -> DataFrame:
    """Count adverts per cell and topic, with the ratio of the topic's local to global share."""
    adverts = deduplicate_posts(
        filter_adverts_with_topics(_assign_grid_cells(posts)), "cell.*", "topics"
    )
    by_cell_and_topic = explode_topics(adverts).groupBy("cell_x", "cell_y", "keyword")
    counts = staged(
        by_cell_and_topic.agg(
            F.count("*").alias("posts"), count_adverts().alias("adverts")
        )
    )
    topic_totals = counts.groupBy("keyword").agg(F.sum("posts").alias("topic_posts"))
    global_share = F.col("topic_posts") / counts.select(F.sum("adverts")).scalar()
    cell_posts = F.sum("adverts").over(Window.partitionBy("cell_x", "cell_y"))
    cells = counts.withColumn("cell_posts", cell_posts).drop("adverts")
    return cells.join(F.broadcast(topic_totals), "keyword").select(
        *cells.columns,
        (cells.posts / cells.cell_posts / global_share).alias("concentration")
    )


def find_hotspots(posts: DataFrame, min_adverts: int = 3) -> DataFrame:
    """Cluster adjacent cells with at least ``min_adverts`` adverts into regions, one row per cell.

    A region is identified by its westernmost cell, using the southernmost to break ties.
    """
    adverts = deduplicate_posts(
        filter_likely_adverts(_assign_grid_cells(posts)), "cell.*"
    )
    cells = adverts.groupBy("cell_x", "cell_y").agg(F.count("*").alias("posts"))
    cell_id = (cells.cell_x * _GRID_COLUMN_STRIDE + cells.cell_y).cast("long")
    dense_cells = staged(
        cells.filter(cells.posts >= min_adverts).withColumn("node", cell_id)
    )

    neighbour_ids = F.array(
        *(F.col("node") + offset for offset in _FORWARD_NEIGHBOUR_OFFSETS)
    )
    candidate_edges = dense_cells.select(
        F.col("node").alias("source"), F.explode(neighbour_ids).alias("target")
    )
    edges = candidate_edges.join(
        dense_cells.select(F.col("node").alias("target")), "target", "left_semi"
    )
    cell_components = dense_cells.join(connected_components(edges), "node", "left")
    members = staged(
        cell_components.withColumn("component", F.coalesce("component", "node"))
    )
    regions = members.groupBy("component").agg(
        F.min_by("cell_x", "node").alias("hotspot_x"),
        F.min_by("cell_y", "node").alias("hotspot_y"),
        F.count("*").alias("hotspot_cells"),
        F.sum("posts").alias("hotspot_posts"),
    )
    return members.join(prepare_lookup_table(regions), "component").drop(
        "component", "node"
    )


@job
def geo_keyword_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the demand for each topic and show where it is unusually concentrated.

    A ``concentration`` of 2 means that a topic has twice its global share of adverts in that cell.
    """
    return compute_topic_concentration(read_posts(spark, data_dir))


@job
def hiring_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells with high advert counts into hiring regions.

    Returns one row per cell with at least three likely adverts. Adjacent cells, including diagonal
    neighbours, belong to the same region.
    """
    return find_hotspots(read_posts(spark, data_dir))
