"""Extract hashtags, links, rule ids and grid cells from the nested fields of a post or payload."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CELLS_PER_DEGREE = 4


def _distinct_non_null(values: Column) -> Column:
    return F.coalesce(F.array_except(values, F.array(F.lit(None))), F.array())


def hashtags(entities: Column) -> Column:
    """Return the distinct lowercased hashtags, or an empty array if there are none."""
    return _distinct_non_null(F.transform(entities["hashtags"]["tag"], F.lower))


def extract_rule_ids(matching_rules: Column) -> Column:
    """Return the distinct ids of the rules a payload matched, or an empty array if none."""
    return _distinct_non_null(matching_rules["id"])


def extract_urls(entities: Column) -> Column:
    """Return each entry's most fully resolved URL without query string or fragment, or null.

    URL fields are selected individually so that Parquet schema pruning skips titles and images.
    """
    urls = entities["urls"]
    fields_by_priority = ("unwound_url", "expanded_url", "url")

    def normalise_url(entry: Column) -> Column:
        url = F.coalesce(*(entry[name] for name in fields_by_priority))
        return F.substring_index(F.substring_index(url, "?", 1), "#", 1)

    url_entries = F.arrays_zip(*(urls[name].alias(name) for name in fields_by_priority))
    return F.transform(url_entries, normalise_url)


def links(entities: Column) -> Column:
    """Return the distinct normalised URLs, or an empty array if there are none."""
    return _distinct_non_null(extract_urls(entities))


def link_host(link: Column) -> Column:
    """Return the lowercased host of a URL without port or leading ``www.``, or null if missing."""
    host = F.lower(F.regexp_extract(link, r"://(?i:www\.)?([^/:]*)", 1))
    return F.nullif(host, F.lit(""))


def to_grid_cell(geo: Column) -> Column:
    """Map coordinates to a quarter-degree cell ``(cell_x, cell_y)``; null if invalid or (0, 0)."""
    point = geo["coordinates"]["coordinates"]
    longitude = F.get(point, 0)
    latitude = F.get(point, 1)
    is_valid = (
        (F.size(point) == 2)
        & longitude.between(-180, 180)
        & latitude.between(-90, 90)
        & ((longitude != 0) | (latitude != 0))
    )
    cell = F.struct(
        F.floor(longitude * CELLS_PER_DEGREE).cast("int").alias("cell_x"),
        F.floor(latitude * CELLS_PER_DEGREE).cast("int").alias("cell_y"),
    )
    return F.when(is_valid, cell)
