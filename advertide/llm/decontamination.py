"""Detect benchmark contamination in training data, and remove the matching spans or documents.

The benchmark's normalised word n-grams are broadcast as a hash set. Every document n-gram is looked
up in it and each hit is verified by exact comparison, so the corpus is scanned once with no
shuffle. A benchmark too large to broadcast falls back to a join on n-grams, with the same results.
"""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertide.llm.frames import (
    document_key,
    let,
    apply_text_udf,
    stored,
    text_or_empty,
    make_temp_column_name,
    join_findings,
)
from advertide.llm.ranges import (
    RANGES_SCHEMA,
    merge_ranges,
    ranges_or_empty,
    remove_word_ranges,
)
from advertide.llm.sliding import hash_windows, hash_words
from advertide.operators.sizing import estimate_size_bytes

NGRAM_SIZE = 10

# The hash set is about six times the size of the benchmark text.
BROADCAST_TEXT_BYTES = 16 * 2**20

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_HITS_SCHEMA = (
    f"struct<n_words: long, ranges: {RANGES_SCHEMA}, item_ids: array<string>>"
)


def _tokenise_bytes(data: bytes) -> list[bytes]:
    return data.translate(_NORMALISATION_TABLE).split()


@dataclass(frozen=True)
class WindowSet:
    """A sorted index of n-gram hashes, each with its item and byte offset in that item's text."""

    item_ids: list[str | None]
    item_texts: list[bytes]
    item_widths: list[int]
    widths: frozenset[int]
    hashes: np.ndarray
    items: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, benchmark: list[tuple[str | None, bytes]], ngram_size: int
    ) -> "WindowSet":
        ids, texts, widths = [], [], []
        ngrams = [
            (np.empty(0, np.uint64), np.empty(0, np.int32), np.empty(0, np.int32))
        ]
        for item_id, data in benchmark:
            if words := _tokenise_bytes(bytes(data)):
                width = min(ngram_size, len(words))
                hashes = hash_windows(hash_words(words), width)
                starts = np.cumsum(
                    [0, *(len(word) + 1 for word in words[:-width])], dtype=np.int32
                )
                ngrams.append(
                    (hashes, np.full(len(hashes), len(ids), np.int32), starts)
                )
                ids.append(item_id)
                texts.append(b" ".join([*words, b""]))
                widths.append(width)
        hashes, items, offsets = map(np.concatenate, zip(*ngrams, strict=True))
        order = np.argsort(hashes)
        return cls(
            ids,
            texts,
            widths,
            frozenset(widths),
            hashes[order],
            items[order],
            offsets[order],
        )

    def hits(self, data: bytes) -> tuple[int, list[tuple[int, int]], list[str]]:
        """Return a text's word count, its matched word ranges and the ids of the matching items."""
        words = _tokenise_bytes(data)
        word_hashes = hash_words(words)
        is_hit = np.zeros(len(words) + 2, bool)
        # Verify each n-gram only once: it may occur in many items and repeat throughout the text.
        items_by_ngram: dict[bytes, list[int]] = {}
        for width in self.widths:
            hashes = hash_windows(word_hashes, width)
            slots = self.hashes.searchsorted(hashes)
            for start in np.flatnonzero(
                self.hashes.take(slots, mode="clip") == hashes
            ).tolist():
                ngram = b" ".join([*words[start : start + width], b""])
                if ngram not in items_by_ngram:
                    items_by_ngram[ngram] = self._holders(ngram, width, slots[start])
                if items_by_ngram[ngram]:
                    is_hit[start + 1 : start + width + 1] = True
        boundaries = np.flatnonzero(is_hit[1:] != is_hit[:-1]).tolist()
        ids = {
            self.item_ids[item] for items in items_by_ngram.values() for item in items
        } - {None}
        return (
            len(words),
            list(zip(boundaries[::2], boundaries[1::2], strict=True)),
            sorted(ids),
        )

    def _holders(self, ngram: bytes, width: int, slot: int) -> list[int]:
        """Return the items containing ``ngram``, excluding collisions on the hash at ``slot``."""
        bucket = slice(slot, self.hashes.searchsorted(self.hashes[slot], "right"))
        return [
            item
            for item, offset in zip(
                self.items[bucket].tolist(), self.offsets[bucket].tolist(), strict=True
            )
            if self.item_widths[item] == width
            and self.item_texts[item].startswith(ngram, offset)
        ]


@dataclass(frozen=True)
class Benchmark:
    """Evaluation ``items`` (item_id, text) that must not leak into the training data.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. Each item is
    split into n-grams of ``window_words`` words; a shorter item is a single n-gram, and a null or
    empty item has none. A document word is a hit if it is part of any matching n-gram.

    Null and empty documents have no words and no hits, and an empty benchmark matches nothing.
    Duplicate items count once. Items with a null id still match but are omitted from ``item_ids``.
    Each row is checked independently on its full text, and other columns pass through unchanged.
    """

    items: DataFrame
    window_words: int = NGRAM_SIZE
    broadcast_text_bytes: int = BROADCAST_TEXT_BYTES

    def with_hits(self, documents: DataFrame) -> DataFrame:
        """Add or replace ``n_words``, word-level ``hit_ranges`` and sorted string ``item_ids``."""
        df, hits_column = self._searched(documents)
        hits = F.col(hits_column)
        columns = {
            "n_words": hits.n_words,
            "hit_ranges": hits.ranges,
            "item_ids": hits.item_ids,
        }
        return df.withColumns(columns).drop(hits_column)

    def drop_documents(self, documents: DataFrame) -> DataFrame:
        """Drop documents with any hit and return the rest unchanged."""
        df, hits_column = self._searched(documents)
        return df.filter(F.size(F.col(hits_column).ranges) == 0).drop(hits_column)

    def remove_spans(self, documents: DataFrame) -> DataFrame:
        """Remove the matched spans from ``text``, keeping every row."""
        df, hits_column = self._searched(documents)
        cleaned_text = remove_word_ranges(
            F.col("text"), F.col(hits_column).ranges, _SEPARATORS
        )
        return df.withColumn("text", cleaned_text).drop(hits_column)

    def _searched(self, documents: DataFrame) -> tuple[DataFrame, str]:
        """Return the documents with a temporary hits column, and the name of that column."""
        hits_column = make_temp_column_name(documents, "hits")
        items = self.items.select(
            F.col("item_id").cast("string"), text_or_empty().alias("text")
        )
        if estimate_size_bytes(items) > self.broadcast_text_bytes:
            return (
                _find_hits_by_join(documents, items, self.window_words, hits_column),
                hits_column,
            )

        item_rows = items.select("item_id", F.col("text").cast("binary")).collect()
        sc = documents.sparkSession.sparkContext
        broadcast_index = sc.broadcast(vars(WindowSet.of(item_rows, self.window_words)))
        hits = apply_text_udf(
            lambda data: WindowSet(**broadcast_index.value).hits(data),
            _HITS_SCHEMA,
            F.col("text"),
        )
        return documents.withColumn(hits_column, hits), hits_column


def _tokenise_text() -> Column:
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(f"[^{_SEPARATORS}]+"), 0)


def _build_ngrams(words: Column, width: Column) -> Column:
    def build_ngram(_: Column, start: Column) -> Column:
        digest = F.unhex(F.sha1(F.array_join(F.slice(words, start + 1, width), " ")))
        return F.struct(
            digest.alias("window"), start.alias("start"), (start + width).alias("stop")
        )

    return F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - width + 1, F.lit(0))), build_ngram
    )


def _find_hits_by_join(
    documents: DataFrame, items: DataFrame, ngram_size: int, hits_column: str
) -> DataFrame:
    def build_item_ngrams(words: Column) -> Column:
        return _build_ngrams(words, F.least(F.size(words), F.lit(ngram_size)))

    item_ngrams = stored(
        items.select("item_id", F.inline(let(_tokenise_text(), build_item_ngrams)))
        .select("window", (F.col("stop") - F.col("start")).alias("width"), "item_id")
        .distinct()
    )
    widths = {
        ngram_size,
        *(width for (width,) in item_ngrams.select("width").distinct().collect()),
    }

    def build_document_ngrams(words: Column) -> Column:
        return F.concat(
            *(_build_ngrams(words, F.lit(width)) for width in sorted(widths))
        )

    # Compute the key in a separate select to avoid rehashing the full text for every n-gram.
    keyed = documents.select(document_key().alias("document"), "text")
    document_ngrams = keyed.select(
        "document", F.inline(let(_tokenise_text(), build_document_ngrams))
    )
    matches = stored(
        document_ngrams.join(stored(item_ngrams.select("window").distinct()), "window")
    )
    matched_items = (
        matches.select("document", "window")
        .distinct()
        .join(item_ngrams, "window")
        .groupBy("document")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )

    def build_hits_column(finding: Column) -> dict[str, Column]:
        item_ids = F.coalesce(finding.item_ids, F.array())
        fields = F.struct(
            F.size(_tokenise_text()), ranges_or_empty(finding.ranges), item_ids
        )
        return {hits_column: fields.cast(_HITS_SCHEMA)}

    findings = merge_ranges(matches, "document").join(matched_items, "document", "left")
    return join_findings(documents, findings, build_hits_column)
