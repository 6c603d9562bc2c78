"""Kernels that process Arrow batches on the executors."""

import string
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WORD_CHARACTERS = frozenset(string.ascii_lowercase + string.digits + "_")


def _is_whole_word(text: str, start: int, stop: int) -> bool:
    before = text[max(start - 1, 0) : start]
    after = text[stop : stop + 1]
    return before not in _WORD_CHARACTERS and after not in _WORD_CHARACTERS


def find_matching_entries(
    batches: Iterable[pa.Array], entries: pa.Table, whole_words: bool
) -> Iterator[pa.Array]:
    """List the entries whose ``term`` occurs in each text. Null text gives an empty list."""
    indices_by_term = defaultdict(list)
    automaton = ahocorasick.Automaton()
    for index, term in enumerate(entries["term"].to_pylist()):
        indices_by_term[term].append(index)
        automaton.add_word(term, term)
    automaton.make_automaton()

    def find_entry_indices(text: str | None) -> list[int]:
        if not text or not indices_by_term:
            return []
        terms = {
            term
            for end_index, term in automaton.iter(text)
            if not whole_words
            or _is_whole_word(text, end_index + 1 - len(term), end_index + 1)
        }
        return [index for term in terms for index in indices_by_term[term]]

    columns = [column.combine_chunks() for column in entries.columns]
    structs = pa.StructArray.from_arrays(columns, entries.column_names)
    for texts in batches:
        matches = pa.array(
            map(find_entry_indices, texts.to_numpy(zero_copy_only=False)),
            pa.list_(pa.int32()),
        )
        yield pa.ListArray.from_arrays(matches.offsets, structs.take(matches.values))


def first_rows(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch by ``key``, keeping the first occurrence."""
    for batch in batches:
        _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
        yield batch.take(first_indices)


def local_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node of its connected component within one partition.

    All of the partition's edges are loaded into memory, so its size must be bounded.
    """
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = np.concatenate([edges["source"].to_numpy(), edges["target"].to_numpy()])
    ranks = np.concatenate(
        [edges["source_rank"].to_numpy(), edges["target_rank"].to_numpy()]
    )

    nodes, first_indices, inverse = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    rank_order = np.argsort(ranks[first_indices], kind="stable")
    nodes = nodes[rank_order]
    left, right = np.argsort(rank_order)[inverse].reshape(2, -1)

    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    yield pa.record_batch({"node": nodes, "root": nodes[root]})
