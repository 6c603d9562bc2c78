"""Cluster near-duplicate documents by SimHash Hamming distance and keep one per cluster.

Each text is read once to compute an 8-byte fingerprint. Fingerprints are deduplicated before the
search, so any number of exact duplicates adds only one row to it.
"""

from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from advertide.llm.frames import (
    document_key,
    align_join_key_type,
    apply_text_udf,
    stored,
    make_temp_column_name,
)
from advertide.llm.pigeonhole import FINGERPRINT_BITS, find_near_duplicate_edges
from advertide.operators.components import connected_components

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


def fingerprint(data: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes."""
    words = data.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )

    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


@dataclass(frozen=True)
class SimHash:
    """Document-level near-duplicate detection for (doc_id, text) rows.

    Text is split on ASCII whitespace, with A-Z lowercased. Every shingle of ``shingle_words`` words
    counts, including repeats; a shorter text is a single shingle. Documents are linked if their
    fingerprints differ in at most ``max_distance`` bits, and each connected component is a group.

    Null, empty or blank text has fingerprint zero and is linked like any other. Every row is a
    separate document, even if its id is null or duplicated. Empty input produces empty output, and
    other columns do not affect matching.
    """

    shingle_words: int = 3
    max_distance: int = 3

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

        ``component_id`` is the smallest id in the group, and is null only if all its ids are null.
        """
        fingerprints, groups = self._grouped(documents)
        return fingerprints.join(groups, "fingerprint").select(
            "document.doc_id",
            "fingerprint",
            F.col("keeper.doc_id").alias("component_id"),
        )

    def drop_duplicates(self, documents: DataFrame) -> DataFrame:
        """Return one unmodified row per group, choosing the smallest id (nulls last)."""
        _, groups = self._grouped(documents)
        join_key = make_temp_column_name(documents, "document")
        row_number_col = make_temp_column_name(documents, "number")
        canonical_keys = groups.filter("holds_keeper").select(
            F.col("keeper").alias(join_key)
        )
        # Rows with the same id and text may still differ in other columns.
        dedup_window = Window.partitionBy(join_key).orderBy(
            F.to_json(F.struct("*").dropFields("text"))
        )
        return (
            align_join_key_type(
                documents.withColumn(join_key, document_key()), join_key, canonical_keys
            )
            .withColumn(row_number_col, F.row_number().over(dedup_window))
            .filter(F.col(row_number_col) == 1)
            .join(canonical_keys, join_key)
            .drop(join_key, row_number_col)
        )

    def _grouped(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each row's fingerprint and each fingerprint's canonical document (``keeper``)."""
        fingerprint_fn = partial(fingerprint, shingle_words=self.shingle_words)
        fingerprints = stored(
            documents.select(
                document_key().alias("document"),
                apply_text_udf(fingerprint_fn, "long", F.col("text")).alias(
                    "fingerprint"
                ),
            )
        )
        sort_key = F.struct(F.isnull("document.doc_id").alias("lacks_id"), "document")
        unique_fingerprints = stored(
            fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("claim"))
        )

        components = connected_components(
            stored(find_near_duplicate_edges(unique_fingerprints, self.max_distance))
        )
        members = stored(
            components.toDF("fingerprint", "component").join(
                unique_fingerprints, "fingerprint"
            )
        )
        best_by_component = stored(
            members.groupBy("component").agg(F.min("claim").alias("best"))
        )
        best_by_fingerprint = members.join(best_by_component, "component").select(
            "fingerprint", "best"
        )
        canonical = F.coalesce("best", "claim")
        groups = unique_fingerprints.join(
            best_by_fingerprint, "fingerprint", "left"
        ).select(
            "fingerprint",
            canonical.document.alias("keeper"),
            (canonical == F.col("claim")).alias("holds_keeper"),
        )
        return fingerprints, stored(groups)
