"""A trigram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Texts are split on ASCII white space. Words and n-grams are keyed by 64-bit hashes, with no pruning.
Statistics of every order grow with the training text; they are sharded and stay on the executors.

With gain(a b c) = 1 + discounted(a b c) / (backoff(a b) * P(c | b)), and likewise for lower orders,

    P(c | a b) = P(unseen word) * gain(c) * backoff(b) * gain(b c) * backoff(a b) * gain(a b c).

Each gain and backoff belongs to one n-gram, and is 1 for an unseen n-gram. The model is therefore
one table of costs (negative log factors) by key, and a text's cost is the sum over its n-grams.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    exp,
    expr,
    least,
    lit,
    octet_length,
)

from rinkcast.functions.memory import release_unused_memory
from rinkcast.llm.arrays import (
    lengths_to_bounds,
    coalesce_column_batches,
    owners,
    concat_ranges,
    run_bounds,
    text_chunks,
)
from rinkcast.llm.count_runs import (
    RUN_SCHEMA,
    sum_sorted_by_key,
    positions_by_shard,
    merge_runs,
    iter_runs,
    hash_sort,
    pack_run,
    unpack,
)
from rinkcast.llm.frames import PACKED_ROWS_CONF, store
from rinkcast.llm.trigram_shards import (
    LANES,
    NGrams,
    ShardLayout,
    ShardCounts,
    get_cost_shard_ids,
    extended,
    build_indexed_lookup,
    get_lane_mask,
    get_shard_ids,
    compute_partial_counts,
)
from rinkcast.llm.words import NOT_WHITE_SPACE, Words
from rinkcast.session import scratch_tables

BEGIN, END = 0, 1

# Bytes of training text per shard, about a million trigrams.
SHARD_TEXT_BYTES = 8 << 20

# A frequent middle word is split across shards, one for every this many of its trigrams.
TRIGRAMS_PER_WORD = 1 << 18

# The number of passes for computing shard costs and for serving lookups. Each pass frees its
# shuffle files before the next starts.
_FITTING_TURNS, _PASSES = 2, 4

# A shard with more lookups than this is replicated, and its lookups are split across the replicas.
LOOKUPS_PER_REPLICA = 50_000_000
_LOAD_SAMPLE_FRACTION = 0.05

# Used when the counts are too sparse or irregular to estimate valid discounts.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_NGRAMS_PER_BATCH = 1 << 20

# Costs are integer multiples of this many nats, so that their sums are order-independent.
_COST_UNIT = 2.0**-24

_COSTS, _LOOKUPS = range(2)

# The ``kind`` of unigrams in ``compute_partial_counts``, and the sum columns shared by all kinds.
_WORDS = 1
_SUM_COLUMNS = ["n", "once", "twice", "more"]
_TOTAL_SCHEMA = (
    f"kind long, key long, {', '.join(f'{name} long' for name in _SUM_COLUMNS)}"
)


def word_codes(words: Words) -> np.ndarray:
    """Return the hash key of each word. Keys 0 and 1 are reserved for BEGIN and END."""
    return np.maximum(words.hashes(), 2).view(np.int64)


def _extract_trigrams(
    texts: pa.Array, lane_mask: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the trigrams (a, b, c) of BEGIN BEGIN words END, and the trigram count per text.

    Texts without words have no trigrams. ``lane_mask`` selects the lanes to include.
    """
    words = Words.split(texts, NOT_WHITE_SPACE, lower_ascii=False)
    n_words = np.diff(words.bounds)
    bounds = lengths_to_bounds(n_words + 3)
    codes = np.full(bounds[-1], BEGIN, np.int64)
    is_word = np.ones(bounds[-1], bool)
    is_word[bounds[:-1]] = is_word[bounds[:-1] + 1] = is_word[bounds[1:] - 1] = False
    codes[is_word] = word_codes(words)
    codes[bounds[1:][n_words > 0] - 1] = END
    is_trigram_end = codes != BEGIN
    if lane_mask is not None:
        is_trigram_end &= lane_mask.take(codes & LANES - 1)
    starts = np.flatnonzero(is_trigram_end[2:])
    return *(codes[i:].take(starts) for i in range(3)), np.diff(
        np.searchsorted(starts, bounds)
    )


def _ngram_lookup_keys(
    texts: pa.Array, lane_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of the three n-grams ending at each word or END, and their count per text."""
    a, b, c, counts = _extract_trigrams(texts, lane_mask)
    keys = np.column_stack([c, extended(b, c), extended(extended(a, b), c)])
    return keys.ravel(), 3 * counts


def _shard_masks_by_pass(n_shards: int, n_passes: int) -> list[np.ndarray]:
    """Assign shards to passes round-robin and return a boolean shard mask per pass."""
    return [np.arange(n_shards) % n_passes == i for i in range(min(n_passes, n_shards))]


def _coalesce_parts(
    parts: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[list[np.ndarray]]:
    """Coalesce small column batches into larger ones, whose sorted runs compress better."""
    return coalesce_column_batches(parts, _NGRAMS_PER_BATCH)


def _iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[rows] for batch in batches for rows in text_chunks(batch["text"]))


def _count_middle_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (words,) in _coalesce_parts(
        _extract_trigrams(chunk["text"])[1:2] for chunk in _iter_text_chunks(batches)
    ):
        yield pa.record_batch(list(np.unique(words, return_counts=True)), ["word", "n"])


def _plan_shard_layout(texts: DataFrame, n_shards: int) -> ShardLayout:
    """Split BEGIN and a sample's frequent words across shards. Affects only load balancing."""
    sampled = texts.sample(_LOAD_SAMPLE_FRACTION, seed=0).mapInArrow(
        _count_middle_words, "word long, n long"
    )
    width = ceil(F.sum("n") / _LOAD_SAMPLE_FRACTION / TRIGRAMS_PER_WORD).alias("width")
    # Safe to collect: there are at most a few such words per shard.
    hot_words = sampled.groupBy("word").agg(width).filter("width > 1").collect()
    return ShardLayout(
        n_shards, *map(np.array, zip(*sorted(({BEGIN: 1} | dict(hot_words)).items())))
    )


def _partition_trigrams(
    layout: ShardLayout, in_turn: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def select_trigrams(chunk: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        a, b, c, _ = _extract_trigrams(chunk["text"])
        selected = (
            slice(None)
            if in_turn.all()
            else np.flatnonzero(in_turn[layout.shards(b, c)])
        )
        return a[selected], b[selected], c[selected]

    for trigrams in _coalesce_parts(map(select_trigrams, _iter_text_chunks(batches))):
        yield from layout.runs(*trigrams)


def _load_shard_counts(
    layout: ShardLayout, runs: Iterable[dict]
) -> tuple[ShardCounts, Mapping[int, list]]:
    """Load a shard's counts from its trigram runs, which come first, and group the rest by kind."""
    runs_by_kind = groupby(runs, itemgetter("kind"))
    _, trigrams = next(runs_by_kind)
    return ShardCounts.of(layout, trigrams), {
        kind: list(group) for kind, group in runs_by_kind
    }


def _map_shards(
    layout: ShardLayout,
    work: Callable[..., Iterator[pa.RecordBatch]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply ``work`` to the runs of each shard in a partition, releasing memory between shards."""
    for shard, runs in groupby(iter_runs(batches), itemgetter("shard")):
        yield from work(layout, shard, runs)
        release_unused_memory()


def _emit_partial_sums(
    layout: ShardLayout, shard: int, runs: Iterable[dict]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of (key, partial ``_SUM_COLUMNS``, source shard) for half as many shards."""
    for kind, keys, *sums in compute_partial_counts(layout, runs):
        padding = [np.zeros_like(keys)] * (len(_SUM_COLUMNS) - len(sums))
        columns = keys, *sums, *padding, np.full_like(keys, shard)
        for target, indices in positions_by_shard(
            get_shard_ids(keys, -(-layout.n_shards // 2))
        ):
            yield pack_run(target, kind, [column[indices] for column in columns])


def _merge_partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge partial sums and send each key's totals and owner back to the contributing shards.

    A key has at most one partial sum per shard.
    """
    for (_, kind), runs in groupby(iter_runs(batches), itemgetter("shard", "kind")):
        keys, *sums, shards = merge_runs(runs, len(_SUM_COLUMNS) + 2)
        bounds = run_bounds(keys)
        totals = *sum_sorted_by_key(keys, *sums), np.minimum.reduceat(
            shards, bounds[:-1]
        )
        group_ids = owners(bounds)
        for shard, indices in positions_by_shard(shards):
            yield pack_run(
                shard, kind, [column[group_ids[indices]] for column in totals]
            )


def _owned_totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for run in iter_runs(batches):
        *columns, owner = unpack(run)
        columns = [np.full_like(owner, run["kind"]), *columns]
        yield pa.record_batch(columns, ["kind", "key", *_SUM_COLUMNS]).filter(
            owner == run["shard"]
        )


def _sums_across_shards(
    texts: DataFrame, layout: ShardLayout
) -> tuple[DataFrame, DataFrame]:
    """Return materialized totals by kind and key, and their runs for each contributing shard.

    Each total is owned by its lowest-numbered contributing shard.
    """
    runs = texts.mapInArrow(
        partial(_partition_trigrams, layout, np.ones(layout.n_shards, bool)), RUN_SCHEMA
    )
    partial_sums = _repartition_and_sort(runs, "shard").mapInArrow(
        partial(_map_shards, layout, _emit_partial_sums), RUN_SCHEMA
    )
    shard_totals = store(
        _repartition_and_sort(partial_sums, "shard").mapInArrow(
            _merge_partial_sums, RUN_SCHEMA
        ),
        PACKED_ROWS_CONF,
    )
    return store(shard_totals.mapInArrow(_owned_totals, _TOTAL_SCHEMA)), shard_totals


def _estimate_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts 0, 1, 2 and 3+ from how many n-grams have counts 1 to 4."""
    n = count_of_counts[:4].astype(float)
    discounts = FALLBACK_DISCOUNTS
    if n.all():
        estimated = (
            np.arange(1, 4) - np.arange(2, 5) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:3]
        )
        discounts = estimated if (estimated > 0).all() else discounts
    return np.array([0.0, *discounts])


def _discount_column(counts: DataFrame) -> Column:
    """Return the discount for each count ``n`` in a table of n-grams of one order."""
    count_of_counts = counts.agg(
        *(count_if(col("n") == n) for n in range(1, 5))
    ).first()
    discounts = lit(_estimate_discounts(np.array(count_of_counts)).tolist())
    return discounts[least("n", lit(3)).cast("int")]


def _discounted_mass(discounts: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Return the total mass discounted from each context, given its ``_SUM_COLUMNS``."""
    return sum(discount * count for discount, count in zip(discounts[1:], sums[1:]))


def _fit_higher_orders(totals: DataFrame) -> tuple[dict[int, np.ndarray], float]:
    """Return the bigram and trigram discounts, and the product of their start-of-text backoffs."""
    begin = np.array([BEGIN], np.int64)
    start_keys = {2: BEGIN, 3: extended(begin, begin).item()}
    selected = totals.filter((col("kind") < 0) | col("key").isin(*start_keys.values()))
    stats = {
        row[:2]: row[2:]
        for row in selected.select("kind", "key", *_SUM_COLUMNS).collect()
    }
    discounts, start_backoff = {}, 1.0
    for order, key in start_keys.items():
        if sums := stats.get((order, key)):
            discounts[order] = _estimate_discounts(
                np.array([stats[-order, n][0] for n in range(1, 5)])
            )
            start_backoff *= float(_discounted_mass(discounts[order], sums)) / sums[0]
    return discounts, start_backoff


def _cost_runs(
    n_shards: int, keys: np.ndarray, factors: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Convert the ``factors`` of sorted keys to fixed-point costs and yield one run per shard."""
    for shard, indices in positions_by_shard(get_cost_shard_ids(keys, n_shards)):
        costs = np.rint(np.log(factors[indices]) / -_COST_UNIT).astype(np.int64)
        yield pack_run(shard, _COSTS, [keys[indices], costs])


def _context_totals(
    shard: int, ngrams: NGrams, totals: Iterable[dict], discounts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each context's global count and discounted mass, and whether ``shard`` owns it."""
    _, *global_sums, owner = merge_runs(totals, len(_SUM_COLUMNS) + 2)
    sums = ngrams.context_sums()
    is_owned = ~ngrams.is_divided
    for row, total in zip(sums, global_sums):
        row[ngrams.is_divided] = total
    is_owned[ngrams.is_divided] = owner == shard
    return sums[0].copy(), _discounted_mass(discounts, sums), is_owned


def _smooth(
    n_shards: int,
    discounts: Mapping[int, np.ndarray],
    n_pairs: int,
    unseen: float,
    layout: ShardLayout,
    shard: int,
    runs: Iterable[dict],
) -> Iterator[pa.RecordBatch]:
    """Yield cost runs for a shard's n-grams. Only the owner emits an n-gram that spans shards."""
    counts, totals = _load_shard_counts(layout, runs)
    to_cost_runs = partial(_cost_runs, n_shards)
    _, n, *_, owner = merge_runs(totals[_WORDS], len(_SUM_COLUMNS) + 2)
    probabilities = (n - discounts[_WORDS][np.minimum(n, 3)]) / n_pairs + unseen
    yield from to_cost_runs(
        counts.words[owner == shard], probabilities[owner == shard] / unseen
    )
    for order, ngrams in counts.orders.items():
        n, mass, is_owned = _context_totals(
            shard, ngrams, totals.get(order, ()), discounts[order]
        )
        yield from to_cost_runs(ngrams.context_keys[is_owned], (mass / n)[is_owned])
        discounted = ngrams.counts - discounts[order][np.minimum(ngrams.counts, 3)]
        backoff_mass = mass[ngrams.contexts] * probabilities[ngrams.lower]
        yield from to_cost_runs(ngrams.keys, 1 + discounted / backoff_mass)
        if order + 1 in counts.orders:
            probabilities = (discounted + backoff_mass) / n[ngrams.contexts]


def _fit_unigrams(words: DataFrame) -> tuple[np.ndarray, int, float]:
    """Return the unigram discounts, the sum of unigram counts, and an unseen word's probability."""
    buckets = words.groupBy(least("n", lit(3)), _discount_column(words)).agg(
        F.count("*"), F.sum("n")
    )
    discounts = np.zeros(4)
    sizes = np.zeros(4)
    total = 0
    for count, discount, size, n in buckets.collect():
        discounts[count], sizes[count], total = discount, size, total + n
    backoff = _discounted_mass(discounts, sizes) / total if total else 1
    return discounts, total, float(backoff / (sizes.sum() + 1))


def _shard_loads(
    n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (keys,) in _coalesce_parts(
        _ngram_lookup_keys(chunk["text"])[:1] for chunk in _iter_text_chunks(batches)
    ):
        shards, counts = np.unique(
            get_cost_shard_ids(keys, n_shards), return_counts=True
        )
        yield pa.record_batch({"shard": shards, "n": counts})


def _emit_lookup_requests(
    replicas: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of n-gram lookups for each shard, distributed across its ``replicas``.

    Each run carries the keys of its texts, so it doesn't depend on any other output of its task.
    Shards without replicas are skipped, and no n-grams are built for lanes with only such shards.
    """
    lane_mask = get_lane_mask(replicas > 0)

    def extract_lookups(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = _ngram_lookup_keys(chunk["text"], lane_mask)
        return keys, chunk["key"].to_numpy().repeat(counts)

    for keys, source_keys in _coalesce_parts(
        map(extract_lookups, _iter_text_chunks(batches))
    ):
        for shard, indices in positions_by_shard(
            get_cost_shard_ids(keys, len(replicas))
        ):
            if not replicas[shard]:
                continue
            text_bounds, (sorted_keys, order) = run_bounds(
                source_keys.take(indices)
            ), hash_sort(keys.take(indices))
            text_keys = source_keys[indices[text_bounds[:-1]]]
            replica = (int(text_keys.sum()) + len(indices)) % int(replicas[shard])
            key_bounds = run_bounds(sorted_keys)
            columns = (
                sorted_keys.take(key_bounds[:-1]),
                np.diff(key_bounds),
                owners(text_bounds).take(order),
                text_keys,
            )
            yield pack_run(shard, _LOOKUPS, columns, replica)


def _lookup_shard_costs(runs: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    """Index a shard's cost runs, which come first, then stream the lookups and sum them by text."""
    lookup_cost = np.zeros_like
    for kind, group in groupby(runs, itemgetter("kind")):
        if kind == _COSTS:
            lookup_cost = build_indexed_lookup(
                *sum_sorted_by_key(*merge_runs(group, 2))
            )
            continue
        for keys, repeats, text_idx, text_keys in map(unpack, group):
            eos_start, eos_stop = (
                repeats[:i].sum() for i in np.searchsorted(keys, [END, END + 1])
            )
            sums = {
                "cost": np.bincount(text_idx, lookup_cost(keys).repeat(repeats)).astype(
                    np.int64
                ),
                "n_lookups": np.bincount(text_idx),
                "n_rows": np.bincount(
                    text_idx[eos_start:eos_stop], minlength=len(text_keys)
                ),
            }
            yield pa.record_batch({"key": text_keys, **sums})


def _lookup_costs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, runs in groupby(iter_runs(batches), itemgetter("shard", "replica")):
        yield from _lookup_shard_costs(runs)
        release_unused_memory()


def _repartition_and_sort(runs: DataFrame, *keys: str) -> DataFrame:
    return runs.repartition(*keys).sortWithinPartitions(*keys, "kind")


def _sum_by_key(costs: DataFrame) -> DataFrame:
    return costs.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in costs.columns[1:])
    )


@dataclass(frozen=True)
class TrigramModel:
    """Sharded cost tables in shared storage, plus two factors that n-gram lookups don't cover.

    ``unseen`` is the probability of an unseen word, and ``opening`` is the start-of-text backoff.
    """

    tables: Sequence[DataFrame]
    n_shards: int
    unseen: float
    opening: float

    @property
    def costs(self) -> DataFrame:
        """The union of the cost runs in all ``tables``."""
        return reduce(DataFrame.union, self.tables)

    @classmethod
    def fit(cls, train_docs: DataFrame, n_shards: int | None = None) -> "TrigramModel":
        """Fit the model on all trigrams in ``text``. With none, every text has a perplexity of 1.

        The discounted unigram mass is spread uniformly over the vocabulary plus one unknown-word
        token. By default the number of shards scales with the text size; it doesn't affect any
        probability. The input is scanned several times.
        """
        sc = train_docs.sparkSession.sparkContext
        if n_shards is None:
            (n_bytes,) = store(
                train_docs.agg(F.sum(octet_length("text")).alias("size"))
            ).first()
            min_shards = min(2 * sc.defaultParallelism, 256)
            n_shards = max((n_bytes or 0) // SHARD_TEXT_BYTES, min_shards)
            n_shards += -n_shards % _PASSES
        texts = train_docs.select("text")
        layout = _plan_shard_layout(texts, n_shards)
        costs = []
        # Trigrams are several times larger than the text, so they are shuffled twice, not stored.
        with scratch_tables() as keep:
            with scratch_tables() as keep_for_outer_scope:
                totals, shard_totals = _sums_across_shards(texts, layout)
                keep_for_outer_scope(shard_totals)
                discounts, start_backoff = _fit_higher_orders(totals)
                words = totals.filter(col("kind") == _WORDS)
                discounts[_WORDS], n_pairs, unseen = _fit_unigrams(words)
            smooth = partial(_smooth, n_shards, discounts, n_pairs, unseen)
            shard_totals = shard_totals.filter("kind > 0")
            for pass_idx, shard_mask in enumerate(
                _shard_masks_by_pass(n_shards, _FITTING_TURNS)
            ):
                runs = texts.mapInArrow(
                    partial(_partition_trigrams, layout, shard_mask), RUN_SCHEMA
                )
                runs = runs.union(
                    shard_totals.filter(col("shard") % _FITTING_TURNS == pass_idx)
                )
                shards = _repartition_and_sort(runs, "shard")
                pass_costs = shards.mapInArrow(
                    partial(_map_shards, layout, smooth), RUN_SCHEMA
                )
                costs.append(keep(store(pass_costs, PACKED_ROWS_CONF)))
        return cls(costs, n_shards, unseen, start_backoff)

    def _replicas(self, texts: DataFrame) -> np.ndarray:
        """Estimate how many replicas each shard's lookups need. Affects only load balancing."""
        count_fn = partial(_shard_loads, self.n_shards)
        loads = texts.sample(_LOAD_SAMPLE_FRACTION, seed=0).mapInArrow(
            count_fn, "shard long, n long"
        )
        shards, sample_counts = loads.groupBy("shard").sum("n").toArrow().columns
        replicas = np.ones(self.n_shards, np.int32)
        n_lookups = sample_counts.to_numpy() / _LOAD_SAMPLE_FRACTION
        replicas[shards.to_numpy()] = np.ceil(n_lookups / LOOKUPS_PER_REPLICA)
        return replicas

    def _join(self, texts: DataFrame, replicas: np.ndarray) -> DataFrame:
        """Sum the n-gram costs for each text key, given the number of ``replicas`` per shard."""
        shards = np.arange(self.n_shards, dtype=np.int32)
        replica_ids = {
            "shard": shards.repeat(replicas),
            "replica": concat_ranges(0, replicas).astype(np.int32),
        }
        # Small enough to broadcast: one row per join task.
        replica_ids = broadcast(
            texts.sparkSession.createDataFrame(pa.table(replica_ids))
        )
        costs = self.costs.drop("replica").join(replica_ids, "shard")
        runs = texts.mapInArrow(
            partial(_emit_lookup_requests, replicas), RUN_SCHEMA
        ).unionByName(costs)
        partial_costs = _repartition_and_sort(runs, "shard", "replica").mapInArrow(
            _lookup_costs, "key long, cost long, n_lookups long, n_rows long"
        )
        return store(
            _sum_by_key(
                partial_costs.withColumn("cost", col("cost").cast("decimal(28)"))
            )
        )

    def perplexities(
        self, docs: DataFrame, key: Column, n_passes: int = _PASSES
    ) -> DataFrame:
        """Return n_rows, n_words and per-word perplexity for each ``key`` whose text has words.

        The END token counts as a predicted word. Rows with the same key should have the same text.
        Shards are joined to the texts in ``n_passes`` passes, each of which frees its shuffle files
        before the next; more passes use less disk and give the same result.
        """
        texts = docs.select(key.alias("key"), "text")
        replicas = self._replicas(texts)
        pass_costs = [
            self._join(texts, replicas * mask)
            for mask in _shard_masks_by_pass(self.n_shards, n_passes)
        ]
        n_predicted = expr("n_lookups div (3 * n_rows)")
        cost = expr("double(cost / n_rows)") * _COST_UNIT - math.log(self.opening)
        return _sum_by_key(reduce(DataFrame.union, pass_costs)).select(
            "key",
            "n_rows",
            (n_predicted - 1).alias("n_words"),
            (exp(cost / n_predicted) / self.unseen).alias("perplexity"),
        )
