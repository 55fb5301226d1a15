"""Group rare spelling variants under frequent words at edit distance 1.

The alphabet is divided into groups, and a word's frequency vector counts its letters in each. One
edit increments at most one count and decrements at most one other. A depth-first search of the
vector trie therefore finds all candidates within a budget of one surplus and one deficit.
"""

import heapq
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    struct,
    when,
)

from rinkcast.llm.arrays import (
    code_points,
    mix64,
    owners,
    concat_ranges,
    run_bounds,
    slice_by_size,
    chunked_text_udf,
)
from rinkcast.llm.count_trie import (
    MAX_COUNT,
    MAX_LEVELS,
    Budget,
    CountTrie,
    join_neighbours,
    pack_counts,
)
from rinkcast.llm.edit_distance import within_distance
from rinkcast.llm.frames import lower_ascii, store

LATIN_WORD = r"[A-Za-zÀ-ÿ]+"

BLOCK_WORDS = 1 << 16

_ONE_EDIT_BUDGET = Budget(surplus=1, deficit=1, total=2)
_PAIR_BATCH_SIZE = 1 << 18
_WORD_STATS_SCHEMA = "word string, n long, n_near long, form string, form_n long"


def explode_words(docs: DataFrame, pattern: str = LATIN_WORD) -> DataFrame:
    """Return a (doc_id, word) row for every match in each full text, after lowercasing A-Z.

    Null or empty text produces no rows. Duplicate input rows are not deduplicated.
    """
    words = regexp_extract_all(lower_ascii(col("text")), lit(pattern), 0)
    return docs.select("doc_id", explode(words).alias("word"))


def _count_letters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.bincount(code_points(batch["word"])[0])
        yield pa.record_batch(
            {"letter": np.flatnonzero(counts), "n": counts[counts > 0]}
        )


def _assign_letter_groups(vocabulary: DataFrame) -> np.ndarray:
    """Map code points to groups balanced by frequency, with the most frequent in group 0."""
    partial_counts = vocabulary.select("word").mapInArrow(
        _count_letters, "letter long, n long"
    )
    # Safe to collect: there is at most one row per Unicode code point.
    letters, counts = map(
        np.asarray, partial_counts.groupBy("letter").sum("n").toArrow().columns
    )
    groups = np.zeros(letters.max(initial=0) + 1, np.uint8)
    loads = [(0, group) for group in range(MAX_LEVELS)]
    for i in np.lexsort((letters, -counts)):
        load, groups[letters[i]] = loads[0]
        heapq.heapreplace(loads, (load + counts[i], loads[0][1]))
    return groups


def _build_frequency_vectors(groups: np.ndarray, words: pa.Array) -> pa.Array:
    codes, offsets = code_points(words)
    flat_indices = owners(offsets) * MAX_LEVELS + groups[codes]
    counts = np.bincount(flat_indices, minlength=len(words) * MAX_LEVELS)
    return pa.array(pack_counts(counts.reshape(-1, MAX_LEVELS)))


class _Leaves(NamedTuple):
    """Words sorted by frequency vector, with ``bounds`` giving the offsets of each trie leaf.

    Anagrams share a leaf, so prefix and suffix hashes are used to avoid cross joining two leaves.
    If two words are one edit apart and the shorter has at least s letters, they share either the
    first s // 2 letters or the last s - s // 2. A leaf's ``reach`` is its word length capped at 15.
    ``halves[cut, end]`` hashes each word's prefix (end=0) or suffix (end=1) for s = reach - cut.
    """

    words: pa.RecordBatch
    vectors: np.ndarray
    bounds: np.ndarray
    reach: np.ndarray
    halves: np.ndarray

    @classmethod
    def arrange(cls, words: pa.RecordBatch) -> "_Leaves":
        words = words.sort_by("vector")
        vectors, (codes, offsets) = words["vector"].to_numpy(), code_points(
            words["word"]
        )
        capped_lengths = np.minimum(np.diff(offsets), MAX_COUNT)
        affix_hashes = np.zeros((2, 2, len(words)), np.uint64)
        for cut, (prefix, suffix) in enumerate(affix_hashes):
            size = capped_lengths - cut
            prefix[:], suffix[:] = 2 * size, 2 * size + 1
            for i in range((MAX_COUNT + 1) // 2):
                prefix[:] = mix64(prefix) + codes.take(
                    offsets[:-1] + i, mode="clip"
                ) * (2 * i + 1 < size)
                suffix[:] = mix64(suffix) + codes.take(
                    offsets[1:] - 1 - i, mode="clip"
                ) * (2 * i < size)
        bounds = run_bounds(vectors)
        affix_hashes = mix64(affix_hashes).view(np.int64)
        return cls(
            words,
            vectors[bounds[:-1]],
            bounds,
            capped_lengths[bounds[:-1]],
            affix_hashes,
        )


class _WordTrie:
    """A block's words indexed by a frequency vector trie, then by prefix and suffix in each leaf."""

    def __init__(self, words: pa.RecordBatch) -> None:
        self.leaves = _Leaves.arrange(words)
        self.trie = CountTrie.build(self.leaves.vectors, MAX_LEVELS)
        keys = (self.leaves.halves + owners(self.leaves.bounds)).ravel()
        order = np.argsort(keys)
        self.members = order % len(words)
        self.bounds = run_bounds(keys[order])
        self.keys = keys[order[self.bounds[:-1]]]

    def candidates(self, probe: _Leaves) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each candidate pair once, as indices into ``probe`` and this trie's words."""
        for queries, leaves in self.trie.search(probe.vectors, _ONE_EDIT_BUDGET):
            sizes = probe.bounds[queries + 1] - probe.bounds[queries]
            cuts = (
                (self.leaves.reach[leaves] < probe.reach[queries])
                .repeat(sizes)
                .view(np.uint8)
            )
            probe_indices = concat_ranges(probe.bounds[queries], sizes)
            leaves = leaves.repeat(sizes)
            keys = probe.halves[cuts, :, probe_indices] + leaves[:, None]
            positions = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            starts = self.bounds[positions]
            counts = (self.bounds[positions + 1] - starts) * (
                self.keys[positions] == keys
            )
            for chunk in slice_by_size(counts.sum(axis=1), _PAIR_BATCH_SIZE):
                build_indices = self.members[
                    concat_ranges(starts[chunk].ravel(), counts[chunk].ravel())
                ]
                pairs = np.sort(
                    probe_indices[chunk].repeat(counts[chunk].sum(axis=1)) << 32
                    | build_indices
                )
                yield np.divmod(pairs[run_bounds(pairs)[:-1]], 1 << 32)


def _tally(
    ratio: float, residents: pa.RecordBatch, visitors: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each matched word's neighbour count and preferred form, per probe batch."""
    trie = _WordTrie(residents)
    for probe in chain([trie.leaves], map(_Leaves.arrange, visitors)):
        sides = [trie.leaves] if probe is trie.leaves else [trie.leaves, probe]
        words = pa.concat_batches([side.words for side in sides]).select(["word", "n"])
        encoded = code_points(words["word"])
        counts = words["n"].to_numpy()
        by_rank = pc.sort_indices(
            words, [("n", "descending"), ("word", "ascending")]
        ).to_numpy()
        ranks = np.argsort(by_rank)
        n_near = np.zeros(len(words), np.int64)
        best_ranks = ranks.copy()
        for probe_indices, build_indices in trie.candidates(probe):
            probe_indices += len(words) - len(probe.words)
            is_match = probe_indices > build_indices
            is_match[is_match] = within_distance(
                *encoded, probe_indices[is_match], build_indices[is_match], 1
            )
            for src, dst in (
                (probe_indices[is_match], build_indices[is_match]),
                (build_indices[is_match], probe_indices[is_match]),
            ):
                np.add.at(n_near, src, 1)
                np.minimum.at(best_ranks, src, ranks[dst])
        matched = np.flatnonzero(n_near)
        form_indices = by_rank[best_ranks[matched]]
        forms = words.take(
            pa.array(form_indices, mask=counts[form_indices] < ratio * counts[matched])
        )
        columns = [
            *words.take(matched).columns,
            pa.array(n_near[matched]),
            *forms.columns,
        ]
        yield pa.record_batch(columns, ["word", "n", "n_near", "form", "form_n"])


def _with_roots(forms: DataFrame) -> DataFrame:
    """Resolve each word's root form by pointer doubling. Word counts bound the chain length."""
    words = store(
        forms.selectExpr("*", "coalesce(form, word) AS root", "form IS NULL AS settled")
    )
    while not (unresolved := words.filter("NOT settled")).isEmpty():
        parents = words.selectExpr("word AS root", "root AS next", "settled")
        updated = unresolved.drop("settled").join(parents, "root").drop("root")
        words = store(
            words.filter("settled").unionByName(
                updated.withColumnRenamed("next", "root")
            )
        )
    return words


def group_spellings(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3, ratio: float = 2
) -> DataFrame:
    """Return one row per vocabulary word: word, form, root, n, n_near and form_n.

    The vocabulary is the non-null values of ``word`` with at least ``min_length`` code points that
    occur in n >= ``min_count`` rows; there is no maximum length. Two words are neighbours if they
    differ by one inserted, deleted or substituted code point; n_near is a word's neighbour count.

    A word's ``form`` is its most frequent neighbour, with ties broken by ascending code point
    order, provided that form_n >= ``ratio`` * n. Otherwise it is null. The ``root`` is the last
    word in the chain of forms, and words with the same root belong to the same group.
    """
    if min_length < 1 or ratio <= 1:
        raise ValueError("min_length must be positive, and ratio above 1")
    words = occurrences.select("word").groupBy("word").agg(count("*").alias("n"))
    vocabulary = store(
        words.filter((length("word") >= min_length) & (col("n") >= min_count))
    )
    vector_udf = chunked_text_udf(
        partial(_build_frequency_vectors, _assign_letter_groups(vocabulary)), "long"
    )
    vectors = store(vocabulary.withColumn("vector", vector_udf("word")))
    compute_stats = partial(_tally, ratio)
    partial_stats = join_neighbours(
        vectors,
        MAX_LEVELS,
        _ONE_EDIT_BUDGET,
        BLOCK_WORDS,
        compute_stats,
        _WORD_STATS_SCHEMA,
    )
    sort_key = when(isnotnull("form"), struct((-col("form_n")).alias("less"), "form"))
    forms = (
        vocabulary.unionByName(partial_stats, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(F.sum("n_near").alias("n_near"), F.min(sort_key).alias("best"))
        .selectExpr(
            "word", "n", "coalesce(n_near, 0) n_near", "best.form", "-best.less form_n"
        )
    )
    return _with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
