"""Test the sharded Kneser-Ney model against a dictionary-based reference implementation."""

import math
import random
import tracemalloc
from collections import Counter, defaultdict
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from rinkcast.llm import kneser_ney
from rinkcast.llm.count_runs import (
    sum_sorted_by_key,
    merge_runs,
    hash_argsort,
    pack_run,
)
from rinkcast.llm.kneser_ney import FALLBACK_DISCOUNTS, TrigramModel
from rinkcast.llm.quality import (
    CrossFittedModel,
    drop_low_quality,
    score_quality,
    filter_trusted_documents,
)
from rinkcast.llm.trigram_shards import ShardLayout, build_indexed_lookup
from rinkcast.llm.words import NOT_WHITE_SPACE, Words
from rinkcast.sources.tables import small_table
from tests.disk import list_working_tables
from tests.llm.corpus import documents, ids_and_texts
from tests.support import assert_rows

RNG = random.Random(8)
VOCABULARY = [f"w{number}" for number in range(300)]


def random_sentence(n_words):
    return " ".join(
        RNG.choices(VOCABULARY, [1 / (n + 1) ** 1.3 for n in range(300)], k=n_words)
    )


def trigrams(text):
    words = ["<s>", "<s>", *text.split(), "</s>"]
    return list(zip(words, words[1:], words[2:]))


class ReferenceTrigramModel:
    def __init__(self, texts):
        counts = Counter(ngram for text in texts if text for ngram in trigrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for order in (3, 2, 1):
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[order] = [
                0,
                *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)),
            ]
            assert min(self.discounts[order][1:]) > 0
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram):
        backoff_prob = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.followers[()]) + 1)
        )
        counts = self.followers.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not counts:
            return backoff_prob
        count = counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in counts.values())
        return (count - discounts[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            counts.values()
        )

    def perplexity(self, text):
        counts = Counter(trigrams(text))
        cost = -sum(
            count * math.log(self.probability(ngram)) for ngram, count in counts.items()
        )
        return math.exp(cost / counts.total())


@pytest.mark.parametrize("n_shards", [1, 7])
def test_perplexities_and_thresholds_match_reference(spark, monkeypatch, n_shards):
    monkeypatch.setattr(kneser_ney, "LOOKUPS_PER_REPLICA", 200)
    trusted = [*(random_sentence(RNG.randint(1, 60)) for _ in range(150)), None, ""]
    texts = [
        *trusted[:20],
        *(random_sentence(RNG.randint(1, 60)) for _ in range(60)),
        "never seen",
        "w0",
    ]
    rows = [
        (doc_id, text, RNG.choice(["aa", "bb", None]))
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        rows[30],
        rows[30],
        (30, "w1 w2", "aa"),
        (None, "w0 w1 w7 " * 100_000, "bb"),
    ]
    blank_rows = [(90, None, "aa"), (91, " \n", "cc")]
    model = TrigramModel.fit(documents(spark, enumerate(trusted)), n_shards)
    actual = score_quality(
        documents(spark, rows + blank_rows, lang=True), model, 75
    ).collect()

    reference = ReferenceTrigramModel(trusted)
    expected = {
        (doc_id, len(text.split())): reference.perplexity(text)
        for doc_id, text, _ in rows
    }
    scored = [row for row in actual if row.n_words]
    assert len(scored) == len(rows)
    for row in scored:
        assert row.perplexity == pytest.approx(
            expected[row.doc_id, row.n_words], rel=1e-5
        )
        lang_perplexities = sorted(
            other.perplexity for other in scored if other.lang == row.lang
        )
        assert (
            row.threshold
            == lang_perplexities[math.ceil(0.75 * len(lang_perplexities)) - 1]
        )
        assert row.kept == (row.perplexity <= row.threshold)
    unscored = [
        (row.doc_id, row.perplexity, row.kept) for row in actual if not row.n_words
    ]
    assert_rows(unscored, [(90, None, False), (91, None, False)])


def test_words_with_same_hash_prefix_are_counted_separately(spark):
    words = [f"v{i}" for i in range(10_000)]
    words_by_prefix = defaultdict(list)
    hashes = Words.split(pa.array(words), NOT_WHITE_SPACE, lower_ascii=False).hashes()
    for word, first_21_bits in zip(words, hashes >> 43):
        words_by_prefix[first_21_bits].append(word)
    known, colliding = next(
        group for group in words_by_prefix.values() if len(group) == 2
    )
    model = TrigramModel.fit(documents(spark, [(1, f"a {known} b")]), 1)
    docs = documents(
        spark, enumerate(f"a {word} b" for word in (known, colliding, "unseen"))
    )
    actual = dict(
        model.perplexities(docs, col("doc_id")).select("key", "perplexity").collect()
    )
    assert actual[0] < actual[1] == actual[2]


def test_sparse_counts_fall_back_to_fixed_discounts(spark):
    model = TrigramModel.fit(documents(spark, [(1, "one short text")]), 1)
    counts = small_table(spark, [(1,), (2,), (3,)], "n long")
    assert_rows(
        counts.select("n", kneser_ney._discount_column(counts)),
        [*enumerate(FALLBACK_DISCOUNTS, 1)],
    )
    # END is never a context, so its cost depends only on its gain. All three words are as likely as END.
    costs = dict(
        zip(*sum_sorted_by_key(*merge_runs(model.costs.toArrow().to_pylist(), 2)))
    )
    gain = math.exp(-costs[kneser_ney.END] * kneser_ney._COST_UNIT)
    assert (4 * gain + 1) * model.unseen == pytest.approx(1, rel=1e-5)
    rows = [
        (1, "one short text", "aa"),
        (2, "one text", "aa"),
        (3, "### $$$", "aa"),
        (4, "", "aa"),
    ]
    docs = documents(spark, rows, lang=True)
    actual = ids_and_texts(drop_low_quality(docs, model, 60), docs)
    assert_rows(actual, [row[:2] for row in rows[:2]])


def test_handles_empty_training_or_scoring_corpus(spark):
    model = TrigramModel.fit(documents(spark, []), 1)
    (row,) = score_quality(
        documents(spark, [(1, "a b", "aa")], lang=True), model
    ).collect()
    assert row.perplexity == pytest.approx(1) and row.kept
    assert score_quality(documents(spark, [], lang=True), model).collect() == []


def test_cross_fitting_prevents_training_data_leakage(spark):
    texts = [
        " ".join(f"own{doc_id}x{position}" for position in range(20))
        for doc_id in range(60)
    ]
    model = CrossFittedModel.fit(
        documents(spark, enumerate(texts[:40] * 2)), max_texts=12
    )
    scored_df = score_quality(
        documents(spark, [(*row, "aa") for row in enumerate(texts)], True), model
    )
    perplexities = [round(row.perplexity, 6) for row in scored_df.collect()]
    # The texts share no words, so each fold's model gives all unseen texts the same score.
    assert len(perplexities) == 60 and len(set(perplexities)) == 2
    keys = [
        sum_sorted_by_key(*merge_runs(fold.costs.toArrow().to_pylist(), 2))[0]
        for fold in model.halves
    ]
    words = kneser_ney.word_codes(
        Words.split(pa.array(texts), NOT_WHITE_SPACE, lower_ascii=False)
    )
    assert sum(len(set(fold_keys) & set(words)) for fold_keys in keys) == 12 * 20


def test_trusted_documents_are_high_quality_and_not_flagged_toxic(spark):
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, 1),
        (3, 0, 0),
        (4, None, 0),
        (5, 1, None),
        (None, 1, 0),
    ]
    labels = small_table(spark, labels, "doc_id long, quality int, toxic int")
    docs = documents(spark, [(doc_id, "text") for doc_id in (1, 2, 3, 4, 5, 6, None)])
    assert_rows(filter_trusted_documents(docs, labels).select("doc_id"), [(1,), (5,)])


def test_cross_fitting_trains_on_all_trusted_texts(spark, monkeypatch):
    monkeypatch.setattr(TrigramModel, "fit", lambda texts: texts.count())
    trusted = spark.range(25_000).selectExpr("concat('text ', id) AS text")
    assert sum(CrossFittedModel.fit(trusted).halves) == 25_000


def test_splitting_frequent_words_across_shards_preserves_costs(spark, monkeypatch):
    def fit_parameters(n_shards):
        model = TrigramModel.fit(trusted, n_shards)
        costs = merge_runs(model.costs.toArrow().to_pylist(), 2)
        return sorted(zip(*costs)), model.unseen, model.opening

    trusted = documents(spark, [(doc_id, random_sentence(30)) for doc_id in range(200)])
    expected = fit_parameters(1)
    monkeypatch.setattr(kneser_ney, "TRIGRAMS_PER_WORD", 40)
    assert kneser_ney._plan_shard_layout(trusted.select("text"), 5).widths.max() >= 5
    assert fit_parameters(5) == expected


def test_single_use_models_give_same_scores_and_drop_intermediate_tables(spark):
    docs = documents(spark, [(doc_id, random_sentence(30)) for doc_id in range(40)])
    tables_before = list_working_tables(spark)
    scores = CrossFittedModel.fit(docs, single_use=True).perplexities(
        docs, col("doc_id")
    )
    new_table_columns = [
        spark.read.parquet(path).columns
        for path in list_working_tables(spark) - tables_before
    ]
    assert new_table_columns == [scores.columns] * 2
    assert_rows(
        scores, CrossFittedModel.fit(docs).perplexities(docs, col("doc_id")).collect()
    )


def test_hash_argsort_orders_keys_differing_only_in_low_bits():
    rng = np.random.default_rng(8)
    keys = np.concatenate(
        [rng.integers(-(2**63), 2**63, 500), rng.integers(-9, 9, 500)]
    )
    assert np.array_equal(hash_argsort(keys), np.argsort(keys, kind="stable"))


def peak_bytes(batches):
    tracemalloc.start()
    try:
        assert sum(map(len, batches))
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_task_peak_memory_does_not_grow_with_shard_count():
    layout = ShardLayout(3, np.array([kneser_ney.BEGIN]), np.array([1]))
    runs = list(
        layout.runs(*np.random.default_rng(8).integers(-(2**63), 2**63, (3, 300_000)))
    )
    one_shard_peak, three_shard_peak = (
        peak_bytes(
            kneser_ney._map_shards(layout, kneser_ney._emit_partial_sums, task_runs)
        )
        for task_runs in (runs[:1], runs)
    )
    assert len(runs) == 3 and three_shard_peak < 1.1 * one_shard_peak


def test_shard_load_peak_memory_is_under_three_times_shard_size():
    keys = np.sort(np.random.default_rng(8).integers(-(2**63), 2**63, (20, 20_000)))
    runs = [
        pack_run(0, kneser_ney._COSTS, [run_keys, np.ones_like(run_keys)])
        for run_keys in keys
    ]
    texts = pa.record_batch({"key": [1], "text": ["a b"]})
    runs += kneser_ney._emit_lookup_requests(np.ones(1, np.int32), [texts])
    assert peak_bytes(kneser_ney._lookup_costs(runs)) < 3 * (2 * keys.nbytes)


def test_stored_costs_are_not_compressed_twice(spark):
    model = TrigramModel.fit(documents(spark, [(1, "a b c")]), 1)
    (file,) = model.costs.inputFiles()
    row_group = pq.read_metadata(urlparse(file).path).row_group(0)
    assert {row_group.column(i).compression for i in range(row_group.num_columns)} == {
        "UNCOMPRESSED"
    }


def test_each_ngram_is_generated_once_across_passes(monkeypatch):
    original_extended = kneser_ney.extended
    ngram_counts = []

    def extended_spy(keys, words):
        ngram_counts.append(len(keys))
        return original_extended(keys, words)

    monkeypatch.setattr(kneser_ney, "extended", extended_spy)
    texts = pa.record_batch({"key": [1, 2], "text": [" ".join(VOCABULARY), None]})
    runs = [
        run
        for mask in kneser_ney._shard_masks_by_pass(8, 4)
        for run in kneser_ney._emit_lookup_requests(1 * mask, [texts])
    ]
    n_lookups = sum(
        batch["n_lookups"].to_numpy().sum() for batch in kneser_ney._lookup_costs(runs)
    )
    assert sum(ngram_counts) == n_lookups == 3 * (len(VOCABULARY) + 1)


def test_fit_does_not_materialize_a_row_per_word_per_shard(spark, monkeypatch):
    original_store = kneser_ney.store
    row_counts = []
    rng = random.Random(9)

    def store_spy(df, *options):
        stored_df = original_store(df, *options)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(kneser_ney, "store", store_spy)
    words = [f"v{i}" for i in range(1000)]
    TrigramModel.fit(documents(spark, [(1, " ".join(rng.choices(words, k=20_000)))]), 4)
    assert max(row_counts) < 1.1 * len(words)


@pytest.mark.parametrize("n_keys", [0, 1, 2, 5000])
@pytest.mark.parametrize("span", [(-(2**63), 2**63), (2**61, 2**62), (-9, 9)])
def test_indexed_lookup_matches_dict_lookup(n_keys, span):
    rng = np.random.default_rng(8)
    keys = rng.integers(*span, n_keys)
    keys = np.unique(np.concatenate([keys, keys[2:50] ^ 1, keys[2:50] ^ 2]))
    reference = {key: i + 1 for i, key in enumerate(keys.tolist())}
    query_keys = np.concatenate(
        [keys, keys ^ 4, rng.integers(*span, 99), [-(2**63), 0, 2**63 - 1]]
    )
    actual = build_indexed_lookup(keys, np.arange(len(keys)) + 1)(query_keys)
    assert actual.tolist() == [reference.get(key, 0) for key in query_keys.tolist()]
