"""Small synthetic corpora and reference implementations shared by the operator tests."""

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rinkcast.sources.tables import small_table

# Names that collide with the operators' internal columns, plus two that need quoting.
COLLIDING_COLUMNS = (
    "kept text_key digest shard size row node found lost fate verdict wanted earlier length offset "
    "Score n_words key line a.b c`d"
).split()


def documents(
    spark: SparkSession, rows: Iterable[tuple], lang: bool = False
) -> DataFrame:
    """Create a DataFrame of (doc_id, text) or (doc_id, text, lang), plus ``COLLIDING_COLUMNS``."""
    schema = "doc_id long, text string" + ", lang string" * lang
    extra_cols = [lit("extra").alias(name) for name in COLLIDING_COLUMNS]
    return (
        small_table(spark, list(rows), schema).repartition(3).select("*", *extra_cols)
    )


def ids_and_texts(filtered_df: DataFrame, docs: DataFrame) -> list[tuple]:
    """Collect (doc_id, text) pairs, asserting that the schema and extra columns are unchanged."""
    assert filtered_df.dtypes == docs.dtypes
    rows = filtered_df.collect()
    assert all(row[name] == "extra" for row in rows for name in COLLIDING_COLUMNS)
    return [(row.doc_id, row.text) for row in rows]


def random_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ne su ta ri on é ßa"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, count: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), count):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def brute_force_components(
    items: Sequence, are_linked: Callable[..., bool]
) -> list[int]:
    """Label each item with the lowest index in its connected component by comparing all pairs."""
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if labels[i] != labels[j] and are_linked(items[i], items[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
