"""Hard negative mining for contrastive training, using exact search on an inverted multi-index.

A hard negative has a different label from its anchor and scores high against it, but clearly below
a positive: candidates that score as high as a positive are too often mislabelled.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    floor,
    forall,
    isnotnull,
    row_number,
    struct,
    transform,
    xxhash64,
)

from rinkcast.llm.frames import store, store_with_row_ids
from rinkcast.llm.multi_index import (
    FULL_SCORE_RANGE,
    MultiIndex,
    ShardedIndex,
    as_matrix,
)

_HIT_COLUMNS = ("row", "slot", "found_id", "score")
_HIT_SCHEMA = ", ".join(f"{name} long" for name in _HIT_COLUMNS)


@dataclass(frozen=True)
class MiningConfig:
    """How many examples to mine, and the negatives' score range in percent of a positive's score.

    Each component x is quantized to floor(``scale`` * x), so that scores and ties are exact.
    """

    n_positives: int = 5
    n_negatives: int = 10
    least_percent: int = 30
    most_percent: int = 90
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.n_positives, self.n_negatives, self.scale) < 1:
            raise ValueError("n_positives, n_negatives and scale must be positive")
        if not 0 <= self.least_percent <= self.most_percent <= 100:
            raise ValueError("the percentages must ascend from 0 to at most 100")

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return the minimum and maximum score of a negative for this positive."""
        min_score = -(-self.least_percent * positive_score // 100)
        return min_score, self.most_percent * positive_score // 100


def _search_positives(
    mining: MiningConfig, index: MultiIndex, anchor: dict, vector: np.ndarray
):
    def is_positive(rows: np.ndarray) -> np.ndarray:
        return (index.labels[rows] == anchor["label"]) & (
            index.ids[rows] != anchor["id"]
        )

    return index.search(vector, [FULL_SCORE_RANGE], mining.n_positives, is_positive)


def _search_negatives(
    mining: MiningConfig, index: MultiIndex, anchor: dict, vector: np.ndarray
):
    def is_negative(rows: np.ndarray) -> np.ndarray:
        return index.labels[rows] != anchor["label"]

    windows = [mining.window(positive["score"]) for positive in anchor["positives"]]
    return index.search(vector, windows, mining.n_negatives, is_negative)


def _search_shard(search: partial, index: MultiIndex, anchors: pa.Table) -> pa.Table:
    """Return one shard's hits for each anchor (``row``) and score window (``slot``)."""
    vectors = as_matrix(anchors["vector"].combine_chunks())
    hits = []
    for anchor, vector in zip(anchors.drop_columns("vector").to_pylist(), vectors):
        for slot, (ids, scores) in enumerate(search(index, anchor, vector)):
            hits.append(np.stack(np.broadcast_arrays(anchor["row"], slot, ids, scores)))
    return pa.table(list(np.hstack(hits)), _HIT_COLUMNS)


def _best(
    index: ShardedIndex, anchors: DataFrame, search: partial, k: int
) -> DataFrame:
    """Return the global top ``k`` hits per anchor and slot. A task emits at most ``k`` for each."""
    rank_window = Window.partitionBy("row", "slot").orderBy(desc("score"), "found_id")
    hits = index.search(anchors, partial(_search_shard, search), _HIT_SCHEMA)
    return hits.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return rows of anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``embeddings`` has vec_id, embedding and a label of any type. A row's score is its inner
    product with the anchor; rows are ranked by descending score, then ascending vec_id. An anchor's
    positives are its top rows with the same label and a different id. Each positive gets the top
    rows with other labels in its score window, ranked from 1. Fewer are returned if too few
    qualify; a positive with a negative score has no window.

    Rows with a null id, label or vector, or with a null or non-finite component, are ignored.
    Short or empty vectors are zero-padded, and pairs whose score overflows a long are dropped.
    Duplicate rows count separately, both as anchors and as candidates. Empty input gives no rows.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    quantized = transform("embedding", lambda x: floor(x.cast("double") * mining.scale))
    valid_rows = embeddings.filter(
        isnotnull("vec_id") & isnotnull("label") & is_finite
    ).select(
        col("vec_id").cast("long").alias("id"),
        xxhash64("label").alias("label"),
        quantized.alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    rows = store_with_row_ids(valid_rows, "row")
    index = ShardedIndex.build(rows)
    anchors = rows.filter("is_anchor").drop("is_anchor")

    positive_hits = _best(
        index, anchors, partial(_search_positives, mining), mining.n_positives
    )
    positives = collect_list(struct("found_id", "score")).alias("positives")
    paired = store(anchors.join(positive_hits.groupBy("row").agg(positives), "row"))
    negative_hits = _best(
        index, paired, partial(_search_negatives, mining), mining.n_negatives
    )
    return negative_hits.join(
        paired.select("row", "id", "positives"), "row"
    ).selectExpr(
        "id AS anchor_id",
        "positives[slot].found_id AS positive_id",
        "rank",
        "found_id AS negative_id",
        "positives[slot].score AS positive_score",
        "score AS negative_score",
    )
