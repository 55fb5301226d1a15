"""Detect and remove benchmark contamination in training documents.

Texts are lowercased (ASCII only) and split into words on non-alphanumeric ASCII characters. A
window is an n-gram of ``width`` words from a benchmark item, or the whole item if it is shorter.
The window hashes are broadcast, every document n-gram is looked up, and each hash match is
verified word by word. Documents are only shuffled if the benchmark needs multiple broadcasts.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    lit,
    octet_length,
    size,
    substring,
    when,
    zip_with,
)

from rinkcast.llm.arrays import (
    list_column,
    concat_ranges,
    run_bounds,
    struct_column,
    chunked_text_udf,
)
from rinkcast.llm.frames import (
    unique_column_name,
    let,
    store,
    text_key,
    join_document_values,
)
from rinkcast.llm.words import Words, build_byte_table, hash_ngrams
from rinkcast.operators.ranking import with_running_counts

WINDOW_WORDS = 13

# A document is contaminated if at least 1 / WORDS_PER_HIT of its words are matched.
WORDS_PER_HIT = 20

# Maximum size of the benchmark text per broadcast; its index is about eight times as large. Larger
# benchmarks are sharded, and the documents are scanned once per shard.
BENCHMARK_SHARD_BYTES = 16 << 20
_ITEM_BYTES = 32

_WORD_BYTES = build_byte_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

_SPANS_SCHEMA = (
    "array<struct<first_word long, n_words long, start_byte long, end_byte long>>"
)
_MATCHES_SCHEMA = (
    f"struct<n_words long, n_hit long, spans {_SPANS_SCHEMA}, item_ids array<string>>"
)


def _build_window_set(
    hashes: np.ndarray, ngrams: np.ndarray, starts: np.ndarray, items: np.ndarray
):
    """Index the distinct windows of one width by hash, with a start position and source items."""
    _, ngram_ids = np.unique(
        ngrams.view(f"V{ngrams.strides[0]}").ravel(), return_inverse=True
    )
    order = np.lexsort((items, ngram_ids, hashes))
    order = order[run_bounds(ngram_ids[order], items[order])[:-1]]
    item_offsets = run_bounds(ngram_ids[order])
    distinct = order[item_offsets[:-1]]
    shift = 64 - max(16, (8 * len(distinct)).bit_length())
    occupied = np.zeros(1 << (64 - shift), bool)
    occupied[hashes >> shift] = True
    return {
        "shift": shift,
        "occupied": occupied,
        "hashes": hashes[distinct],
        "starts": starts[distinct].astype(np.int32),
        "item_bounds": item_offsets.astype(np.int32),
        "items": items[order].astype(np.int32),
    }


def _build_index(items: pa.Table, width: int) -> dict:
    """Index a benchmark shard as plain arrays: its encoded words and one window set per width."""
    words = Words.split(items["text"].combine_chunks(), _WORD_BYTES, lower_ascii=True)
    encoded = words.spelled(np.arange(len(words.starts))).dictionary_encode()
    codes = encoded.indices.to_numpy()
    hashes = words.hashes()
    lengths = np.diff(words.bounds)
    widths = np.minimum(lengths, width)
    window_sets = {}
    for n in np.unique(widths[widths > 0]).tolist():
        item_indices = np.flatnonzero(widths == n)
        n_windows = lengths[item_indices] - n + 1
        starts = concat_ranges(words.bounds[item_indices], n_windows)
        ngrams = np.lib.stride_tricks.sliding_window_view(codes, n)[starts]
        source_items = np.repeat(item_indices, n_windows)
        window_sets[n] = _build_window_set(
            hash_ngrams(hashes, n)[starts], ngrams, starts, source_items
        )
    item_ids = items["item_id"].combine_chunks()
    return {
        "item_ids": item_ids,
        "vocabulary": encoded.dictionary,
        "codes": codes,
        "sets": window_sets,
    }


def _find_occurrences(index: dict, width: int, words: Words, word_hashes: np.ndarray):
    """Return the text, start word and window indices of each verified match of the given width."""
    window_set = index["sets"][width]
    hashes = hash_ngrams(word_hashes, width)
    starts = np.flatnonzero(window_set["occupied"][hashes >> window_set["shift"]])
    low, high = (
        window_set["hashes"].searchsorted(hashes[starts], side)
        for side in ("left", "right")
    )
    starts, window_idx = np.repeat(starts, high - low), concat_ranges(low, high - low)
    text_idx = np.searchsorted(words.bounds, starts, "right") - 1
    is_match = starts + width <= words.bounds[text_idx + 1]
    for offset in range(width):
        expected = index["vocabulary"].take(
            index["codes"][window_set["starts"][window_idx] + offset]
        )
        is_match &= pc.equal(words.spelled(starts + offset), expected).to_numpy(
            zero_copy_only=False
        )
    return text_idx[is_match], starts[is_match], window_idx[is_match]


def _hit_spans(words: Words, hits: np.ndarray) -> pa.Array:
    """Merge the ascending word indices in ``hits`` into maximal contiguous spans for each text."""
    text_idx = np.searchsorted(words.bounds, hits, "right") - 1
    offsets = run_bounds(text_idx, hits - np.arange(len(hits)))
    first = hits[offsets[:-1]]
    last = hits[offsets[1:] - 1]
    text_idx = text_idx[offsets[:-1]]
    spans = struct_column(
        first_word=first - words.bounds[text_idx],
        n_words=last - first + 1,
        start_byte=words.starts[first] - words.text_starts[text_idx],
        end_byte=words.ends[last] - words.text_starts[text_idx],
    )
    return list_column(spans, np.searchsorted(text_idx, np.arange(len(words.bounds))))


def _scan_texts(index: dict, texts: pa.Array, prior_spans: pa.Array) -> pa.Array:
    """Match a chunk of texts against the index. Words in ``prior_spans`` also count as matched."""
    words = Words.split(texts, _WORD_BYTES, lower_ascii=True)
    word_hashes = words.hashes()
    hits = np.zeros(len(words.starts), bool)
    starts, lengths = (
        prior_spans.flatten().field(name).to_numpy()
        for name in ("first_word", "n_words")
    )
    hits[
        concat_ranges(
            words.bounds[prior_spans.value_parent_indices().to_numpy()] + starts,
            lengths,
        )
    ] = True
    pairs = [np.empty(0, np.int64)]
    for width, window_set in index["sets"].items():
        text_idx, starts, window_idx = _find_occurrences(
            index, width, words, word_hashes
        )
        for offset in range(width):
            hits[starts + offset] = True
        text_idx, window_idx = np.divmod(
            np.unique(text_idx << 32 | window_idx), 1 << 32
        )
        low = window_set["item_bounds"][window_idx]
        high = window_set["item_bounds"][window_idx + 1]
        pairs.append(
            np.repeat(text_idx, high - low) << 32
            | window_set["items"][concat_ranges(low, high - low)]
        )
    text_idx, item_idx = np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)
    item_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    hits = np.flatnonzero(hits)
    return struct_column(
        n_words=np.diff(words.bounds),
        n_hit=np.diff(np.searchsorted(hits, words.bounds)),
        spans=_hit_spans(words, hits),
        item_ids=list_column(index["item_ids"].take(item_idx), item_offsets),
    )


def _shard_benchmark(benchmark: DataFrame, share_bytes: int) -> Iterator[DataFrame]:
    """Deduplicate the items and split them into shards of at most ``share_bytes`` plus one item."""
    items = benchmark.select(col("item_id").cast("string"), "text").dropna(
        subset="text"
    )
    item_bytes = octet_length(concat_ws("", "item_id", "text")) + _ITEM_BYTES
    items = items.distinct()
    (total_bytes,) = items.agg(coalesce(F.sum(item_bytes), lit(0))).first()
    if total_bytes <= share_bytes:
        yield items
        return
    items_with_offsets = store(
        with_running_counts(items, item_bytes, ["item_id", "text"])
    )
    for start in range(0, total_bytes, share_bytes):
        in_shard = col("n_before").between(start, start + share_bytes - 1)
        yield items_with_offsets.filter(in_shard).select("item_id", "text")


def _match_shard(shard: DataFrame, width: int, prior_spans: Column) -> Column:
    index = shard.sparkSession.sparkContext.broadcast(
        _build_index(shard.toArrow(), width)
    )
    scan_udf = chunked_text_udf(
        lambda texts, spans: _scan_texts(index.value, texts, spans), _MATCHES_SCHEMA
    )
    return scan_udf("text", coalesce(prior_spans, array()).cast(_SPANS_SCHEMA))


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, match_col: str, width: int, share_bytes: int
) -> DataFrame:
    """Add the struct column ``match_col``. The last shard's scan merges all earlier matches."""
    if width < 1:
        raise ValueError("a window needs at least one word")
    *prior_shards, last_shard = _shard_benchmark(benchmark, share_bytes)
    if not prior_shards:
        return docs.withColumn(match_col, _match_shard(last_shard, width, array()))

    def find_shard_matches(shard: DataFrame) -> DataFrame:
        matches = _match_shard(shard, width, array()).alias("found")
        scanned_docs = docs.select("doc_id", text_key().alias("text_key"), matches)
        return store(scanned_docs.filter("found.n_hit > 0").distinct())

    fields = "spans", "item_ids"
    aggs = [flatten(collect_list(f"found.{field}")).alias(field) for field in fields]
    prior_matches = (
        reduce(DataFrame.union, map(find_shard_matches, prior_shards))
        .groupBy("doc_id", "text_key")
        .agg(*aggs)
    )
    prior_col = unique_column_name(docs, "earlier")
    item_ids = concat(
        col(match_col)["item_ids"], coalesce(col(prior_col)["item_ids"], array())
    )
    return (
        join_document_values(docs, prior_matches, prior_col)
        .withColumn(match_col, _match_shard(last_shard, width, col(prior_col)["spans"]))
        .withColumn(match_col, col(match_col).withField("item_ids", item_ids))
        .drop(prior_col)
    )


def _is_contaminated(matches: Column) -> Column:
    return (matches["n_hit"] > 0) & (
        WORDS_PER_HIT * matches["n_hit"] >= matches["n_words"]
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    share_bytes: int = BENCHMARK_SHARD_BYTES,
) -> DataFrame:
    """Return doc_id, n_words, n_hit, spans, item_ids and contaminated for each input row.

    A word is matched if it falls within any occurrence of a window from ``benchmark``
    (item_id, text). ``spans`` lists the contiguous runs of matched words, and ``item_ids`` lists
    the distinct matching items as sorted strings.

    Null texts in either table have no words. Items with a null ID still match but aren't listed.
    Duplicate items count once. Texts are never truncated, and document IDs pass through unchanged.
    """
    scanned_docs = _with_matches(
        docs.select("doc_id", "text"), benchmark, "found", width, share_bytes
    )
    item_ids = array_sort(array_distinct(array_compact("found.item_ids")))
    return scanned_docs.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        "found.spans",
        item_ids.alias("item_ids"),
        _is_contaminated(col("found")).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    share_bytes: int = BENCHMARK_SHARD_BYTES,
) -> DataFrame:
    """Filter out contaminated documents, leaving the remaining rows unchanged."""
    match_col = unique_column_name(docs, "found")
    scanned_docs = _with_matches(docs, benchmark, match_col, width, share_bytes)
    return scanned_docs.filter(~_is_contaminated(col(match_col))).drop(match_col)


def cut_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    share_bytes: int = BENCHMARK_SHARD_BYTES,
) -> DataFrame:
    """Remove every matched span from the text, keeping all rows. Null texts stay null."""
    match_col = unique_column_name(docs, "found")
    spans = col(match_col)["spans"]

    def remove_spans(raw: Column) -> Column:
        starts = array_prepend(spans["end_byte"], lit(0).cast("long"))
        ends = array_append(spans["start_byte"], octet_length(raw).cast("long"))
        segments = zip_with(
            starts,
            ends,
            lambda start, end: substring(raw, start + 1, end - start).cast("string"),
        )
        return array_join(segments, "")

    cleaned_text = let(col("text").cast("binary"), remove_spans)
    text = when(size(spans) > 0, cleaned_text).otherwise(col("text"))
    scanned_docs = _with_matches(docs, benchmark, match_col, width, share_bytes)
    return scanned_docs.withColumn("text", text).drop(match_col)
