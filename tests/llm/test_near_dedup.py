import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rinkcast.llm import linking
from rinkcast.llm.linking import link_groups, drop_singleton_groups
from rinkcast.llm.minhash import MinHash
from rinkcast.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from rinkcast.llm.rare_shingles import split_candidate_groups
from tests.llm.corpus import (
    documents,
    brute_force_components,
    ids_and_texts,
    random_text,
    replace_random_words,
)
from tests.support import assert_rows


def shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - width + 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def test_components_match_brute_force_with_small_blocks(spark, as_if_large):
    rng = random.Random(4)
    base_text = random_text(rng, 120)
    long_text = random_text(rng, 30_000)
    texts = [
        *(replace_random_words(rng, base_text, rng.randint(1, 5)) for _ in range(150)),
        *(f"{base_text} {random_text(rng, 40)}" for _ in range(30)),
        *(numbered_words(start, start + 100) for start in range(0, 280, 7)),
        *(random_text(rng, rng.randint(1, 80)) for _ in range(60)),
        *[numbered_words(1000, 1022), numbered_words(1000, 1019)],
        *[numbered_words(2000, 2021), numbered_words(2000, 2018)],
        *[
            "Two words",
            "two\tWORDS\n",
            "É",
            "é",
            None,
            None,
            "",
            " \n",
            long_text,
            long_text + " more",
        ],
    ]
    rng.shuffle(texts)
    shingle_sets = [shingles(text, 3) for text in texts]
    component_ids = brute_force_components(
        shingle_sets, lambda a, b: a and 100 * len(a & b) >= 85 * len(a | b)
    )
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), MinHash(3, 85)
    ).drop("text_key")
    assert_rows(
        result_df,
        [
            (i, len(shingle_sets[i]), component_id, i == component_id)
            for i, component_id in enumerate(component_ids)
        ],
    )


def is_near(one, other, percent=85):
    return 100 * len(one & other) >= percent * len(one | other)


def template_pages(first_word, n_pages, n_unique_words):
    """Generate pages that share a 200-word template, each followed by its own unique words."""
    template = numbered_words(first_word, first_word + 200)
    starts = range(
        first_word + 200, first_word + 200 + n_pages * n_unique_words, n_unique_words
    )
    return [
        f"{template} {numbered_words(start, start + n_unique_words)}"
        for start in starts
    ]


def divided(spark, texts, minhash):
    docs = documents(spark, enumerate(texts))
    members = docs.selectExpr("0L AS group", "doc_id AS node", "0 AS weight", "text")
    return {
        row.node: row.group
        for row in split_candidate_groups(members, minhash).collect()
    }


def test_template_page_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 16)
    high_overlap = template_pages(0, 150, 30)
    low_overlap = template_pages(100_000, 400, 50)
    template_and_pages = [
        numbered_words(200_000, 200_200),
        *template_pages(200_000, 150, 30),
    ]
    texts = [
        *high_overlap,
        *low_overlap,
        *template_and_pages,
        *(f"{page} more" for page in high_overlap[:9] + low_overlap[:9]),
    ]
    component_ids = brute_force_components(
        [shingles(text, 3) for text in texts], is_near
    )
    result_df = find_near_duplicates(documents(spark, enumerate(texts)), MinHash(3, 85))
    assert len(set(component_ids)) == 150 + 400 + 1
    assert_rows(
        result_df.select("doc_id", "component_id"), list(enumerate(component_ids))
    )


def test_rare_shingle_split_keeps_only_near_duplicate_template_pages(spark):
    pages = template_pages(0, 500, 30)
    groups = divided(
        spark, [*pages, *(f"{page} more" for page in pages[:20])], MinHash(3, 85)
    )
    assert groups == {
        doc_id + offset: doc_id for doc_id in range(20) for offset in (0, 500)
    }


def test_rare_shingle_split_preserves_pairs_at_or_above_threshold(spark, as_if_large):
    rng = random.Random(8)
    spans = [(rng.randrange(1500), rng.randint(1, 45)) for _ in range(700)]
    spans += [(9000, 17), (9000, 20), (9100, 37), (9103, 37)]
    texts = [numbered_words(start, start + size) for start, size in spans]
    shingle_sets = [shingles(text, 1) for text in texts]
    groups = divided(spark, texts, MinHash(1, 85))
    pairs = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if is_near(shingle_sets[a], shingle_sets[b])
    ]
    assert len(pairs) > 20 and all(
        groups[left] == groups[right] for left, right in pairs
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_keeps_one_row_per_component_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c = (
        numbered_words(start, start + 60) for start in (0, 100, 200)
    )
    expected = [
        (5, text_a),
        (7, text_b),
        (7, "same id, other text"),
        (None, text_c),
        (8, None),
        (8, None),
    ]
    duplicates = [
        (5, text_a),
        (6, text_a + " more"),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (None, text_c),
    ]
    docs = documents(spark, expected + duplicates)
    assert_rows(ids_and_texts(drop_near_duplicates(docs), docs), expected)


def test_large_group_of_similar_members_yields_about_one_link_per_member(spark):
    members = spark.range(20_000).selectExpr("1L AS group", "id AS node", "0 AS weight")

    def match_all(rows):
        assert len(rows) < 2 * linking.BLOCK_MEMBERS
        return lambda left, right: np.ones(len(left), bool)

    links = link_groups(
        drop_singleton_groups(members), members.select("node"), match_all
    ).toPandas()
    assert {*links.root, *links.to} == set(range(20_000))
    assert links.to.nunique() == 1 and len(links) < 21_000


def test_dissimilar_members_of_large_group_are_not_linked(spark):
    members = spark.range(2_500).selectExpr("1L AS group", "id AS node", "0 AS weight")

    def match_first_pair(rows):
        nodes = rows["node"].to_numpy()
        return lambda left, right: nodes[left] + nodes[right] == 1

    links = link_groups(
        drop_singleton_groups(members), members.select("node"), match_first_pair
    )
    assert {frozenset(link) for link in links.collect()} == {frozenset((0, 1))}


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_corrected_jaccard_estimate_is_unbiased(bits):
    minhash = MinHash(width=1, bits=bits)
    starts = [1000 * pair + offset for pair in range(300) for offset in (0, 10)]
    sketches = minhash.sketch(
        pa.array([numbered_words(start, start + 40) for start in starts])
    )
    signatures = sketches.field("signature")
    left = np.arange(0, 600, 2)
    estimates = minhash.estimates(signatures, left, left + 1)
    assert len(signatures[0].as_py()) == 256 * bits // 8
    assert (
        estimates.mean() == pytest.approx(30 / 50, abs=0.01) and estimates.std() < 0.06
    )
    assert minhash.estimates(signatures, left[1:], left[:-1]).mean() == pytest.approx(
        0, abs=0.015
    )


def test_pairs_at_threshold_share_lsh_band_and_pass_signature_filter():
    minhash = MinHash(width=1, percent=85)
    texts = [
        numbered_words(99 * n, 99 * n + size) for n in range(3000) for size in (17, 20)
    ]
    sketches = minhash.sketch(pa.array(texts))
    left = np.arange(0, 6000, 2)
    bands = np.array(sketches.field("bands").to_pylist())
    assert (bands[left] == bands[left + 1]).any(axis=1).all()
    assert minhash.by_signature({"signature": sketches.field("signature")})(
        left, left + 1
    ).all()


@pytest.mark.parametrize(
    "settings", [{"percent": 1}, {"n_hashes": 100}, {"width": 0}, {"bits": 0}]
)
def test_rejects_invalid_minhash_settings(settings):
    with pytest.raises(ValueError):
        MinHash(**settings)
