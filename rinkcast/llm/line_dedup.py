"""Exact and fuzzy line deduplication using a partition-based edit-distance join (Li et al., 2011).

Exact duplicates are merged first, then distinct lines are grouped by shared segments. Most segment
matches are false positives, which a 32-byte sketch prunes before any text is shuffled. The
remaining candidate pairs form connected components, within which each pair is verified by edit
distance only once, however many segments it shares. Longer lines are allowed more edits.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rinkcast.llm.arrays import (
    binary_column,
    lengths_to_bounds,
    code_points,
    flat_bytes,
    list_column,
    mix64,
    concat_ranges,
    run_bounds,
    struct_column,
    text_chunks,
    chunked_text_udf,
)
from rinkcast.llm.components import components, with_component_leaders
from rinkcast.llm.edit_distance import MAX_EDITS, within_distance
from rinkcast.llm.frames import (
    NO_DICTIONARY_CONF,
    MAX_BROADCAST_BYTES,
    MAX_HOT_GROUPS,
    NARROW_ROWS_CONF,
    SMALL_PAGES_CONF,
    unique_column_name,
    let,
    store,
    store_with_row_ids,
    text_key,
    join_document_values,
    join_group_summary,
)
from rinkcast.llm.linking import (
    PairPredicate,
    link_groups,
    link_small_groups,
    drop_singleton_groups,
)
from rinkcast.llm.segments import (
    EDITS_MASK,
    LINE_CHUNK_BYTES,
    allowed_edits,
    fold_chars_to_bytes,
    iter_segment_groups,
)
from rinkcast.operators.joins import broadcast_if_small
from rinkcast.session import scratch_tables

# Edit-distance limit for the longest lines: enough to insert or replace a 15-letter word.
DEFAULT_MAX_EDITS = 16

# Keys shared by more lines than this are hot. Their lines are never collected in one place, and
# are split further if that reduces the cost.
# One extra shuffle of a line costs about as much as ``_COMPARISONS_PER_MOVE`` comparisons.
CROWDED_LINES = 8192
_COMPARISONS_PER_MOVE = 400

# An edit removes up to three trigrams and adds up to three, each of which flips one bit.
_SKETCH_BITS = 256
_BIT_FLIPS_PER_EDIT = 6

# A line's sketch is shuffled once per shared key, so groups are processed in batches. A batch holds
# one group member per ``LINE_BYTES_PER_MEMBER`` bytes of line text, with a minimum size to justify
# the overhead of a job.
LINE_BYTES_PER_MEMBER = 128
LEAST_MEMBERS_AT_ONCE = 1 << 21

# Sample one in this many documents to detect frequent lines. This only affects load balancing.
_SAMPLE_ONE_IN = 100

_CHARACTER_BINS = 32
_DIGEST_COLUMNS = ["hash_1", "hash_2"]
_LENGTH_BITS = 11


def _split(text: Column | str) -> Column:
    return split(text, "\n")


def _is_non_blank(text: Column) -> Column:
    """Check for non-whitespace content, using the first character as a fast path."""
    return (F.ascii(text) > ord(" ")) | text.rlike(r"\S")


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its position and a 128-bit digest.

    The digest is prefixed with the line length, so merging duplicates also sorts lines by length.
    Each join pass then reads only the pages for its own length range.
    """
    line = col("line")
    length = least(octet_length(line), lit((1 << _LENGTH_BITS) - 1)).cast("long")
    hash_bits = shiftrightunsigned(xxhash64(line), _LENGTH_BITS + 1)
    lines = (
        docs.select("doc_id", text_key().alias("text_key"), "text")
        .select(
            "doc_id", "text_key", posexplode(_split("text")).alias("line_no", "line")
        )
        .filter(_is_non_blank(line))
    )
    return lines.select(
        struct("doc_id", "text_key", "line_no").alias("place"),
        shiftleft(length, 63 - _LENGTH_BITS).bitwiseOR(hash_bits).alias("hash_1"),
        xxhash64(lit(1), line).alias("hash_2"),
        line,
    )


def _partition_occurrences(docs: DataFrame) -> DataFrame:
    """Explode lines, add ``n_rows``, and make each line's candidate first occurrences adjacent.

    An occurrence of a frequent line cannot be the first if it follows a sampled one. To avoid skew,
    such occurrences are spread across partitions with null text and an ``n_rows`` of 0. The
    earliest sampled occurrence carries their estimated count.
    """
    sampled = _explode_lines(docs.sample(1 / _SAMPLE_ONE_IN, seed=0)).groupBy(
        _DIGEST_COLUMNS
    )
    estimated_count = (F.count("*") * _SAMPLE_ONE_IN).alias("n_rows")
    sampled = sampled.agg(
        F.min("place").alias("place"), first("line").alias("line"), estimated_count
    )
    frequent_lines = store(sampled.filter(col("n_rows") > _SAMPLE_ONE_IN))
    hot_keys = frequent_lines.selectExpr(*_DIGEST_COLUMNS, "place AS known", "n_rows")
    hot_keys = (
        hot_keys.orderBy(desc("n_rows"), *_DIGEST_COLUMNS)
        .limit(MAX_HOT_GROUPS)
        .drop("n_rows")
    )
    may_be_first = expr("isnull(known) OR place < known")
    return (
        _explode_lines(docs)
        .join(broadcast(hot_keys), _DIGEST_COLUMNS, "left")
        .filter("isnull(known) OR place != known")
        .withColumn("n_rows", may_be_first.cast("long"))
        .withColumn("line", when(may_be_first, col("line")))
        .drop("known")
        .unionByName(frequent_lines)
        .repartition(expr("if(n_rows > 0, hash_2, xxhash64(place))"))
        .sortWithinPartitions("hash_1")
    )


def _merge_duplicates(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Sum ``n_rows`` into each line's first occurrence and null out the text of its duplicates."""
    counts = rows["n_rows"].to_numpy()
    totals = np.zeros(len(rows), np.int64)
    indices = np.flatnonzero(counts)
    keys = pa.table(rows.select([*_DIGEST_COLUMNS, "place"]).take(indices)).flatten()
    keys = keys.rename_columns(
        [name.removeprefix("place.") for name in keys.column_names]
    )
    sort_keys = [(name, "ascending") for name in keys.column_names]
    indices = indices[
        pc.sort_indices(keys, sort_keys, null_placement="at_start").to_numpy()
    ]
    starts = run_bounds(*(rows[name].to_numpy()[indices] for name in _DIGEST_COLUMNS))[
        :-1
    ]
    totals[indices[starts]] = np.add.reduceat(counts[indices], starts)
    updates = {"line": pc.if_else(totals > 0, rows["line"], None), "n_rows": totals}
    return pa.record_batch(
        dict(zip(rows.schema.names, rows.columns)) | updates, schema=rows.schema
    )


def _merge_sorted_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply ``_merge_duplicates`` across batches sorted by ``hash_1``.

    Only the first occurrence of a trailing line is carried over to the next batch.
    """
    pending = []
    for batch in filter(len, batches):
        rows = _merge_duplicates(pa.concat_batches([*pending, batch]))
        n_finished = run_bounds(rows["hash_1"].to_numpy())[-2]
        last_run = rows[n_finished:]
        is_pending = last_run["n_rows"].to_numpy() > 0
        yield from (rows[:n_finished], last_run.filter(~is_pending))
        pending = [last_run.filter(is_pending)]
    yield from pending


def _hash_projections(n_sets: int, level: int, lines: pa.Array) -> pa.Array:
    """Partition the alphabet into ``n_sets`` sets and hash each line's projection onto each set."""
    codes, offsets = code_points(lines)
    codes = codes.astype(np.uint64)
    set_ids = (codes + mix64(codes // n_sets + (level << 32)) % n_sets) % n_sets
    hashes = np.empty((len(lines), n_sets), np.uint64)
    for set_id in range(n_sets):
        indices = np.flatnonzero(set_ids == set_id)
        set_offsets = np.searchsorted(indices, offsets)
        terms = mix64(
            codes[indices] << 32
            | concat_ranges(1, np.diff(set_offsets)).view(np.uint64)
        )
        hashes[:, set_id] = (
            np.diff(np.insert(terms.cumsum(), 0, 0)[set_offsets]) + set_id
        )
    return list_column(
        hashes.view(np.int64).ravel(), lengths_to_bounds(np.full(len(lines), n_sets))
    )


def _hash_projections_by_edits(
    level: int, lines: pa.Array, edits: pa.Array
) -> pa.Array:
    """Hash each line's projections onto ``2 * edits + 1`` character sets."""
    edits = edits.to_numpy()
    parts = [
        _hash_projections(2 * limit + 1, level, lines.filter(edits == limit))
        for limit in np.unique(edits).tolist()
    ]
    return pa.concat_arrays(parts).take(np.argsort(np.argsort(edits, kind="stable")))


def _split_large_groups(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Split large groups, such as templated lines, without losing any near-duplicate pair.

    k edits affect at most 2k characters, so at least one of 2k + 1 disjoint character sets is
    unaffected. Near-duplicate lines are identical when projected onto that set.
    """
    total_cost = F.sum(col("n_rows").cast("double") + _COMPARISONS_PER_MOVE)
    edits = col("group").bitwiseAND(EDITS_MASK)
    finished = []
    split_cost = (2 * edits + 1) * _COMPARISONS_PER_MOVE
    is_large = col("n_rows") > greatest(split_cost, lit(CROWDED_LINES))
    subgroup_key = xxhash64("group", "key").bitwiseAND(~EDITS_MASK).bitwiseOR(edits)
    for level in count():
        large_groups = members.filter(is_large)
        (current_cost,) = large_groups.agg(total_cost).first()
        if current_cost is None:
            break
        projection_udf = chunked_text_udf(
            partial(_hash_projections_by_edits, level), "array<long>"
        )
        subgroups = large_groups.join(texts, "node").withColumn(
            "keys", projection_udf("line", edits)
        )
        subgroups = subgroups.withColumn("key", explode("keys"))
        subgroups = drop_singleton_groups(subgroups.withColumn("group", subgroup_key))
        if (subgroups.agg(total_cost).first()[0] or 0) >= current_cost:
            break
        finished.append(members.filter(~is_large))
        members = subgroups
    return reduce(DataFrame.unionByName, finished, members)


def _build_edit_distance_predicate(
    max_edits: int, rows: pa.RecordBatch
) -> PairPredicate:
    codes, offsets = code_points(rows["line"])
    lengths = np.diff(offsets)
    edit_limits = allowed_edits(lengths, max_edits)
    bin_indices = np.repeat(np.arange(len(rows)) * _CHARACTER_BINS, lengths)
    bin_indices += codes % _CHARACTER_BINS
    histograms = np.bincount(bin_indices, minlength=len(rows) * _CHARACTER_BINS)
    histograms = histograms.astype(np.int32).reshape(-1, _CHARACTER_BINS)

    def is_near_duplicate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        limits = np.minimum(edit_limits[left], edit_limits[right])
        # An edit changes either two character counts by one, or one count and the length.
        l1_distances = abs(histograms[left] - histograms[right]).sum(axis=1)
        mask = l1_distances + abs(lengths[left] - lengths[right]) <= 2 * limits
        mask[mask] = within_distance(
            codes, offsets, left[mask], right[mask], limits[mask]
        )
        return mask

    return is_near_duplicate


def sketches(lines: pa.Array) -> pa.Array:
    """Compute each line's ``n_chars`` and ``sketch``, a parity bitmap of its hashed trigrams."""
    char_bytes, offsets = fold_chars_to_bytes(lines)
    lengths = np.diff(offsets)
    chars = char_bytes[: offsets[-1] + 2].astype(np.uint16)
    hashes = (chars[:-2] * 0x79B1 + chars[1:-1]) * 0xCA6B + chars[2:]
    bit_indices = np.repeat(np.arange(len(lines)) * _SKETCH_BITS, lengths)
    bit_indices += (hashes ^ hashes >> 7) * 0xAE35 >> 8
    n_bits = len(lines) * _SKETCH_BITS
    for from_end in (1, 2):
        bit_indices[offsets[1:][lengths >= from_end] - from_end] = n_bits
    counts = np.zeros(n_bits + 1, np.uint8)
    np.add.at(counts, bit_indices, np.uint8(1))
    bits = np.packbits(counts[:-1] & 1)
    sketch = binary_column(bits, np.arange(len(lines) + 1) * _SKETCH_BITS // 8)
    n_chars = pa.array(lengths.astype(np.int32), mask=np.asarray(lines.is_null()))
    return struct_column(n_chars=n_chars, sketch=sketch)


def _merge_and_sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in filter(len, _merge_sorted_batches(batches)):
        chunks = (
            rows["line"][span] for span in text_chunks(rows["line"], LINE_CHUNK_BYTES)
        )
        yield rows.append_column("facts", pa.concat_arrays(list(map(sketches, chunks))))


def by_sketch(max_edits: int, rows: pa.RecordBatch) -> PairPredicate:
    """Build a sketch-based pair filter with no false negatives and few false positives."""
    bits = flat_bytes(rows["sketch"])[0].view(np.uint64).reshape(len(rows), -1).T.copy()
    lengths = rows["n_chars"].to_numpy()
    edit_limits = allowed_edits(lengths, max_edits)

    def is_candidate_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        limits = np.minimum(edit_limits[left], edit_limits[right])
        mask = abs(lengths[left] - lengths[right]) <= limits
        left, right = left[mask], right[mask]
        hamming_distances = sum(
            (np.bitwise_count(word[left] ^ word[right]) for word in bits), np.int16(0)
        )
        mask[mask] = hamming_distances <= _BIT_FLIPS_PER_EDIT * limits[mask]
        return mask

    return is_candidate_pair


def _filter_by_sketch(
    members: DataFrame, lines: DataFrame, max_edits: int
) -> tuple[DataFrame, ...]:
    """Materialise the distinct sketch-filtered edges of small groups, plus any hot-key members."""
    aggregates = F.count("*").alias("n_rows"), bool_or("indexed").alias("has_segment")
    hot_keys = store(
        members.groupBy("group").agg(*aggregates).filter(col("n_rows") > CROWDED_LINES)
    )
    members = join_group_summary(members, hot_keys, ["group"], ["node"])
    large_groups = members.filter("has_segment")
    small_groups = members.filter(isnull("n_rows"))
    # A component's ID is its smallest node ID. Like a group key, it must hold the edit limit in its
    # low bits.
    tagged_node_expr = f"node * {EDITS_MASK + 1} + (`group` & {EDITS_MASK}) AS node"
    sketches_df = small_groups.join(lines, "node")
    sketches_df = sketches_df.selectExpr(
        "group", tagged_node_expr, "indexed", "n_chars", "sketch"
    )
    edges = link_small_groups(sketches_df, partial(by_sketch, max_edits))
    # Deduplicate edges: near-duplicates share most of their keys, and each key emits the same edge.
    edges = edges.selectExpr(
        "greatest(node, to) AS node", "least(node, to) AS to"
    ).distinct()
    edges = store(edges, NARROW_ROWS_CONF | NO_DICTIONARY_CONF)
    if hot_keys.isEmpty():
        return (edges,)
    return edges, store(large_groups.select("group", "node").distinct())


def _find_candidate_groups(distinct_lines: DataFrame, max_edits: int) -> DataFrame:
    """Materialise the (group, node) rows to verify: connected components and hot-key groups.

    Spurious key matches grow faster than the corpus, so they are discarded after each pass.
    """
    (n_bytes,) = distinct_lines.agg(F.sum("weight")).first()
    batch_size = max((n_bytes or 0) // LINE_BYTES_PER_MEMBER, LEAST_MEMBERS_AT_ONCE)
    edge_dfs, large_group_dfs = [], []
    for lines, members in iter_segment_groups(distinct_lines, max_edits):
        with scratch_tables() as keep:
            members = store(members, NO_DICTIONARY_CONF)
            n_batches = members.count() // batch_size + 1
            for batch_id in range(n_batches):
                batch_df = members.filter(
                    pmod(xxhash64("group"), lit(n_batches)) == batch_id
                )
                edges, *large_groups = map(
                    keep, _filter_by_sketch(batch_df, lines, max_edits)
                )
                edge_dfs.append(edges)
                large_group_dfs += large_groups
    components_df = components(reduce(DataFrame.union, edge_dfs).distinct())
    components_df = components_df.selectExpr(
        "component AS group", f"node div {EDITS_MASK + 1} AS node"
    )
    return store(reduce(DataFrame.union, large_group_dfs, components_df))


def _merge_duplicate_lines(docs: DataFrame) -> DataFrame:
    """Materialise all occurrences. Only a line's first has text, a sketch and ``n_rows`` > 0."""
    lines = _partition_occurrences(docs)
    null_sketch = lit(None).cast("struct<n_chars int, sketch binary>")
    schema = lines.withColumn("facts", null_sketch).schema
    lines = (
        lines.mapInArrow(_merge_and_sketch, schema).select("*", "facts.*").drop("facts")
    )
    lines = lines.withColumn("weight", octet_length("line"))
    return store_with_row_ids(lines, "node", NO_DICTIONARY_CONF | SMALL_PAGES_CONF)


def _find_canonical_lines(distinct_lines: DataFrame, max_edits: int) -> DataFrame:
    """Materialise the digest and canonical position of each line with exact or near duplicates."""
    with scratch_tables() as keep:
        members = keep(_find_candidate_groups(distinct_lines, max_edits))
    candidate_ids = broadcast_if_small(members.select("node"), MAX_BROADCAST_BYTES)
    candidates = store(
        distinct_lines.select("node", "weight", "line").join(
            candidate_ids, "node", "left_semi"
        )
    )
    texts = candidates.drop("weight")
    members = _split_large_groups(
        drop_singleton_groups(members.join(candidates.drop("line"), "node")), texts
    )
    edges = link_groups(
        members, texts, partial(_build_edit_distance_predicate, max_edits)
    )
    return with_component_leaders(
        distinct_lines.selectExpr(*_DIGEST_COLUMNS, "place AS first", "n_rows", "node"),
        edges,
    )


def find_duplicate_lines(
    docs: DataFrame, max_edits: int = DEFAULT_MAX_EDITS
) -> DataFrame:
    """Find exact and near-duplicate lines and map each to the first line of its cluster.

    Returns doc_id, text_key, line_no (zero-based), first_doc_id, first_line_no and ``near``
    (whether the two lines differ). Texts are split on line feeds. Two lines match if they are equal
    or within a Levenshtein distance limit: two edits if the shorter has 24 characters, plus one per
    additional 16, up to ``max_edits``. (If ``max_edits`` is 1, 16 characters suffice.) A cluster is
    a connected component of matches, ordered by doc_id (nulls first), then line_no.

    Lines are compared in full, regardless of length. Blank lines and null texts are never
    duplicates. Rows with the same ID and text count as one document; other rows that share an ID
    are distinguished and ordered by text hash.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be from 0 to {MAX_EDITS}")
    with scratch_tables() as keep:
        lines = _merge_duplicate_lines(docs)
        canonical_df = keep(
            _find_canonical_lines(lines.filter("n_rows > 0"), max_edits)
        )
        exact_duplicates = keep(
            store(
                lines.filter("n_rows = 0").select("place", *_DIGEST_COLUMNS),
                NO_DICTIONARY_CONF,
            )
        )
    return (
        join_group_summary(exact_duplicates, canonical_df, _DIGEST_COLUMNS, ["place"])
        .unionByName(canonical_df.withColumn("place", col("first")))
        .filter("place != leader")
        .selectExpr(
            "place.*",
            "leader.doc_id AS first_doc_id",
            "leader.line_no AS first_line_no",
            "leader != first AS near",
        )
        .distinct()
    )


def _strip_duplicate_lines(docs: DataFrame, max_edits: int, name: str) -> DataFrame:
    """Remove duplicate lines from each text, recording any removals in struct column ``name``."""
    removals = (
        find_duplicate_lines(docs, max_edits)
        .groupBy("doc_id", "text_key")
        .agg(
            expr("sort_array(collect_list(line_no)) AS lines"),
            count_if("near").alias("near"),
        )
    )

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(
            sequence(lit(0), size(lines) - 1), col(name)["lines"]
        )
        return array_join(transform(line_numbers, lambda line_no: lines[line_no]), "\n")

    text = when(isnull(name), col("text")).otherwise(
        let(_split("text"), join_remaining_lines)
    )
    return join_document_values(docs, removals, name).withColumn("text", text)


def deduplicate_lines(docs: DataFrame, max_edits: int = DEFAULT_MAX_EDITS) -> DataFrame:
    """Return doc_id, deduplicated text, removed_lines, n_removed and n_near for each input row.

    Only the first line of each ``find_duplicate_lines`` cluster is kept. Null texts stay null.
    """
    removed_lines = coalesce("lost.lines", array())
    return _strip_duplicate_lines(
        docs.select("doc_id", "text"), max_edits, "lost"
    ).select(
        "doc_id",
        "text",
        removed_lines.alias("removed_lines"),
        size(removed_lines).cast("long").alias("n_removed"),
        coalesce("lost.near", lit(0)).alias("n_near"),
    )


def drop_duplicate_lines(
    docs: DataFrame, max_edits: int = DEFAULT_MAX_EDITS
) -> DataFrame:
    """Remove duplicate lines and drop rows whose text becomes blank as a result."""
    temp_col = unique_column_name(docs, "lost")
    deduplicated_df = _strip_duplicate_lines(docs, max_edits, temp_col)
    return deduplicated_df.filter(isnull(temp_col) | _is_non_blank(col("text"))).drop(
        temp_col
    )
