"""Deduplicate logged conversations by prefix and render them as training text.

A service that logs every request stores a growing snapshot of the conversation for each reply.
A rolling hash identifies every prefix of every conversation, and an anti-join drops conversations
that are a proper prefix of another. Only the remaining ones have their text shuffled and rendered.

The hash is a sum of one 128-bit term per turn and position, so it can be aggregated part by part.
This avoids skew: neither a long conversation nor a common prefix is collected in a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from advertide.llm.frames import (
    align_join_key_type,
    stored,
    exclusive_prefix_sum,
    text_or_empty,
)
from advertide.llm.ranges import RANGES_SCHEMA
from advertide.operators.sizing import broadcast_if_small

TURNS_PER_PART = 2048

_HASH_HALVES = ("high", "low")
_DIGEST_BYTES = 16


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a rendered turn: opening marker, role, text and closing marker."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def _defused(self, text: Column) -> Column:
        """Escape template markers in logged text so that it cannot inject another turn."""
        for marker in (self.opening, self.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return text

    def written(self, turn: Column) -> Column:
        return F.struct(
            F.concat(F.lit(self.opening), self._defused(turn.role), F.lit("\n")).alias(
                "head"
            ),
            F.concat(self._defused(turn.text), F.lit(f"{self.closing}\n")).alias(
                "body"
            ),
            (turn.role == self.trained_role).alias("is_trained"),
        )


def render_maximal(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation that is not a proper prefix of another.

    ``turns`` has the columns (conv_id, turn, role, text). Conversations are compared by the ordered
    roles and full texts of their turns, ignoring the turn numbers themselves. Among duplicates, the
    smallest id is kept. The result has ``conv_id``, ``part``, ``n_turns``, ``n_copies`` (the number
    of identical conversations), ``text`` and ``trained_ranges`` (the code point ranges of the
    replies to train on). A conversation is a single row, part 0, unless its turn numbers reach
    ``turns_per_part``, in which case each range of that size is a row. Parts that are oversized
    because of tied turn numbers are split further, into rows of about that many turns.

    Duplicate rows count once. Null turn numbers sort first, and ties are broken by content digest.
    A null role is rendered as ``unknown``, null text is treated as empty, and rows with a null id
    form one conversation. Empty input gives empty output, and extra columns are ignored.
    """
    part_number = F.greatest(F.floor(F.col("turn") / turns_per_part), F.lit(0)).alias(
        "number"
    )
    normalised = turns.select(
        F.struct(F.struct("conv_id").alias("conversation"), part_number).alias("part"),
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        text_or_empty().alias("text"),
    )

    digest = _hash_turn(normalised.role, normalised.text)
    digests = stored(normalised.select("part", "turn", digest).distinct())
    oversized = broadcast_if_small(
        stored(_find_oversized_parts(digests, turns_per_part))
    )
    maximal_parts = stored(
        _find_maximal_parts(_split_oversized_parts(digests, digests.digest, oversized))
    )
    sorted_turns = _sort_turns(F.collect_set(F.struct("turn", "role", "text")))
    parts = (
        align_join_key_type(
            _split_oversized_parts(normalised, digest, oversized), "part", maximal_parts
        )
        .join(maximal_parts, "part")
        .groupBy("part", "serial", "n_copies")
        .agg(
            F.transform(sorted_turns, lambda turn: template.written(turn)).alias(
                "turns"
            )
        )
    )
    text = F.array_join(
        F.transform("turns", lambda turn: F.concat(turn.head, turn.body)), ""
    )
    return parts.select(
        "part.conversation.conv_id",
        F.col("serial").alias("part"),
        F.size("turns").alias("n_turns"),
        "n_copies",
        text.alias("text"),
        _compute_training_ranges(F.col("turns")).alias("trained_ranges"),
    )


def _hash_turn(role: Column, text: Column) -> Column:
    digest = F.unhex(F.sha2(F.concat(F.sha2(role, 256), text), 256))
    return F.substring(digest, 1, _DIGEST_BYTES).alias("digest")


def _sort_turns(turns: Column) -> Column:
    """Sort collected turns. Digests are incompressible, so they are recomputed, not shuffled."""

    def with_sort_key(turn: Column) -> Column:
        content = (turn[name].alias(name) for name in ("role", "text"))
        return F.struct(
            turn.turn.alias("turn"), _hash_turn(turn.role, turn.text), *content
        )

    return F.sort_array(F.transform(turns, with_sort_key))


def _find_oversized_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return the offset (``begin``) and size (``extent``) of each turn number in oversized parts.

    Both are row counts divided by ``turns_per_part``.
    """
    oversized = stored(
        turns.groupBy("part").count().filter(F.col("count") > turns_per_part)
    )
    turn_counts = (
        turns.join(oversized, "part", "left_semi").groupBy("part", "turn").count()
    )
    offset = exclusive_prefix_sum("count", Window.partitionBy("part").orderBy("turn"))
    return turn_counts.select(
        F.struct("part", "turn").alias("place"),
        (offset / turns_per_part).alias("begin"),
        (F.col("count") / turns_per_part).alias("extent"),
    )


def _split_oversized_parts(
    turns: DataFrame, digest: Column, oversized: DataFrame
) -> DataFrame:
    """Add a ``cut`` field to ``part``, bucketing tied turns by uniformly distributed digest."""
    fraction = F.conv(F.hex(F.substring(digest, 1, 4)), 16, 10).cast("long") / 2**32
    bucket = F.when(oversized.place.isNull(), 0).otherwise(
        F.floor(oversized.begin + fraction * oversized.extent)
    )
    joined = turns.join(oversized, F.struct("part", "turn") == oversized.place, "left")
    return joined.withColumn("part", F.col("part").withField("cut", bucket)).select(
        turns.columns
    )


def _find_maximal_parts(turns: DataFrame) -> DataFrame:
    """Return ``part``, ``serial`` and ``n_copies`` for each part left by prefix deduplication."""
    indexed = _with_prefix_sums(turns, ["turn", "digest"], position=F.lit(1))
    hash_terms = {
        half: F.xxhash64(F.lit(half), "position", "digest").cast("decimal(20, 0)")
        for half in _HASH_HALVES
    }
    hashed = stored(indexed.withColumns(hash_terms).drop("turn", "digest"))
    prefix_hashes = _with_prefix_sums(
        hashed, ["position"], **{half: F.col(half) for half in hash_terms}
    )

    conversation = F.col("part.conversation").alias("conversation")
    full_hashes = hashed.groupBy(conversation).agg(
        *(F.sum(half).alias(half) for half in _HASH_HALVES)
    )
    canonical = F.struct(F.min("conversation.conv_id").alias("conv_id")).alias(
        "conversation"
    )
    maximal = (
        full_hashes.groupBy(*_HASH_HALVES)
        .agg(canonical, F.count("*").alias("n_copies"))
        .join(
            prefix_hashes.select(*_HASH_HALVES).distinct(),
            list(_HASH_HALVES),
            "left_anti",
        )
    )
    parts = turns.select("part").distinct().select("part", conversation)
    conversation_window = Window.partitionBy("conversation").orderBy("part")
    split_count = F.count_if(F.col("part.cut") > 0).over(conversation_window)
    serial = (F.col("part.number") + split_count).alias("serial")
    return parts.join(maximal, "conversation").select("part", serial, "n_copies")


def _with_prefix_sums(
    turns: DataFrame, order_by: list[str], **values: Column
) -> DataFrame:
    """Add or replace columns with each value's exclusive prefix sum within its conversation."""
    conversation_window = Window.partitionBy("part.conversation").orderBy("part")
    part_window = Window.partitionBy("part").orderBy(*order_by)
    part_totals = turns.groupBy("part").agg(
        *(F.sum(values[name]).alias(name) for name in values)
    )
    offsets = F.struct(
        *(
            exclusive_prefix_sum(name, conversation_window).alias(name)
            for name in values
        )
    )
    joined = turns.join(part_totals.select("part", offsets.alias("carried")), "part")
    return joined.withColumns(
        {
            name: joined.carried[name] + exclusive_prefix_sum(values[name], part_window)
            for name in values
        }
    ).drop("carried")


def _compute_training_ranges(turns: Column) -> Column:
    def accumulate(acc: Column, turn: Column) -> Column:
        start = acc.end + F.length(turn.head)
        end = start + F.length(turn.body)
        reply_range = F.struct(start.alias("start"), (end - 1).alias("stop"))
        ranges = F.when(turn.is_trained, F.array_append(acc.ranges, reply_range))
        return F.struct(
            end.alias("end"), F.coalesce(ranges, acc.ranges).alias("ranges")
        )

    initial = F.struct(
        F.lit(0).alias("end"), F.array().cast(RANGES_SCHEMA).alias("ranges")
    )
    return F.aggregate(turns, initial, accumulate).ranges
