import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from rinkcast.llm import spelling
from rinkcast.llm.count_trie import Budget, CountTrie, pack_counts
from rinkcast.llm.spelling import group_spellings, explode_words
from rinkcast.sources.tables import small_table
from tests.llm.corpus import documents
from tests.support import assert_rows


def is_one_edit_apart(left, right):
    short, long = sorted((left, right), key=len)
    prefix_len = next(
        (i for i, pair in enumerate(zip(short, long)) if len(set(pair)) > 1), len(short)
    )
    return (
        left != right
        and short[prefix_len + (len(short) == len(long)) :] == long[prefix_len + 1 :]
    )


def brute_force_spelling_variants(words, min_length=5, min_count=3):
    counts = {
        w: n
        for w, n in Counter(words).items()
        if len(w) >= min_length and n >= min_count
    }
    neighbors = {
        w: [v for v in counts if abs(len(v) - len(w)) < 2 and is_one_edit_apart(v, w)]
        for w in counts
    }
    top_neighbor = {
        w: min(neighbors[w], key=lambda v: (-counts[v], v))
        for w in counts
        if neighbors[w]
    }
    forms = {w: v for w, v in top_neighbor.items() if counts[v] >= 2 * counts[w]}

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return [
        (w, forms.get(w), find_root(w), n, len(neighbors[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    ]


@pytest.mark.parametrize("budget", [Budget(0, 0, 0), Budget(1, 1, 2), Budget(3, 3, 3)])
def test_trie_search_returns_each_vector_within_budget_once(budget):
    rng = np.random.default_rng(1)
    counts = np.unique(rng.choice([0, 1, 2, 14, 15], (600, 5)), axis=0)
    queries = rng.choice([0, 1, 2, 3, 14, 15], (200, 5))
    batches = CountTrie.build(pack_counts(counts), 5).search(
        pack_counts(queries), budget
    )
    actual = sorted(pair for batch in batches for pair in zip(*batch))
    surplus, deficit = (
        (sign * (counts - queries[:, None])).clip(0).sum(axis=2) for sign in (1, -1)
    )
    within_budget = (
        (surplus <= budget.surplus)
        & (deficit <= budget.deficit)
        & (surplus + deficit <= budget.total)
    )
    assert actual and actual == list(zip(*np.nonzero(within_budget)))


@pytest.mark.parametrize(("block_words", "min_length"), [(25, 1), (10_000, 5)])
def test_spelling_groups_match_brute_force(spark, monkeypatch, block_words, min_length):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    rng = random.Random(2)
    vocab = ["".join(rng.choices("abé😀", k=rng.randint(1, 7))) for _ in range(500)]
    # Anagrams share one trie leaf spanning many blocks; long letter runs exceed the packed count limit.
    vocab += [
        *map("".join, permutations("abcde")),
        *map("".join, permutations("abcdd")),
    ]
    vocab += [
        "a" * n + suffix for n in range(13, 19) for suffix in ("", "b", "ba", "c" * 20)
    ]
    vocab += [f"{letter}zzzz" for letter in "abcdefghijklmnopqrstuvwxy￮"]
    words = [word for word in vocab for _ in range(rng.choice([1, 3, 3, 6, 13, 30]))]
    occurrences = small_table(
        spark, [*zip(words), (None,), ("",)], "word string"
    ).repartition(3)
    expected = brute_force_spelling_variants(words, min_length)
    assert any(form and form != root for _, form, root, *_ in expected)
    assert_rows(group_spellings(occurrences, min_length), expected)


def test_group_spellings_handles_edge_cases(spark):
    long_word = "long" * 30_000
    texts = [
        None,
        "",
        "12 ..",
        "Colour color COLOR, co1or",
        "Éclair éclair " * 3,
        "color-color",
    ]
    texts += [
        f"{long_word} " * 6 + f"{long_word}s " * 3,
        "tiede " * 6 + "tiedb " * 6 + "tieda " * 3,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[3])]
    actual = group_spellings(explode_words(documents(spark, rows))).collect()
    words = [
        word for _, text in rows for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]
    assert_rows(
        actual,
        brute_force_spelling_variants(word.encode().lower().decode() for word in words),
    )
    forms = {row.word: row.form for row in actual}
    assert (forms["colour"], forms["tieda"], forms[f"{long_word}s"]) == (
        "color",
        "tiedb",
        long_word,
    )


def test_empty_input_produces_no_words(spark):
    assert group_spellings(explode_words(documents(spark, []))).collect() == []
