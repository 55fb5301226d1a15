"""Perplexity filtering with a model trained on trusted text and per-language thresholds."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from rinkcast.llm.frames import (
    NO_DICTIONARY_CONF,
    MAX_BROADCAST_BYTES,
    filter_documents,
    lowest_hashes,
    without_vectored_reads,
    store,
    store_with_row_ids,
    text_key,
    join_group_summary,
)
from rinkcast.llm.kneser_ney import TrigramModel
from rinkcast.operators.joins import broadcast_if_small, join_null_safe
from rinkcast.operators.ranking import value_counts
from rinkcast.session import scratch_tables

DEFAULT_KEEP_PERCENT = 90


def filter_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep documents with a non-toxic, quality 1 label in ``labels`` (doc_id, quality, toxic)."""
    trusted_ids = labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select(
        "doc_id"
    )
    return docs.join(
        broadcast_if_small(trusted_ids, MAX_BROADCAST_BYTES), "doc_id", "left_semi"
    )


def _fold_id() -> Column:
    return text_key().bitwiseAND(1)


def _fit_distinct(texts: DataFrame) -> TrigramModel:
    return TrigramModel.fit(store(texts.distinct(), NO_DICTIONARY_CONF))


@dataclass(frozen=True)
class TransientModel:
    """A model that is fitted on the distinct ``texts`` at scoring time and deleted afterwards."""

    texts: DataFrame

    def perplexities(self, docs: DataFrame, key: Column) -> DataFrame:
        """Fit a temporary model and score ``docs``. See ``TrigramModel.perplexities``."""
        with scratch_tables() as retain_scores:
            with scratch_tables() as retain_model_table:
                model = _fit_distinct(self.texts)
                for table in model.tables:
                    retain_model_table(table)
            return retain_scores(store(model.perplexities(docs, key)))


@dataclass(frozen=True)
class CrossFittedModel:
    """Two cross-fitted models, so that no text is scored by a model trained on it.

    A model rates its training texts, and their duplicates, a thousand times more likely than
    comparable unseen texts. To avoid this leakage, texts are split into two folds by hash, and each
    fold is scored by the model trained on the other fold's trusted texts.
    """

    halves: tuple[TrigramModel | TransientModel, ...]

    @classmethod
    def fit(
        cls,
        trusted_docs: DataFrame,
        max_texts: int | None = None,
        single_use: bool = False,
    ):
        """Fit on all distinct texts, or on a hash-based sample of ``max_texts`` if given.

        A model takes more disk space than its training texts. When scoring only one corpus, set
        ``single_use`` to keep one of the two models on disk at a time. The scores are the same.
        """
        texts = trusted_docs.select("text")
        if max_texts is not None:
            with scratch_tables():
                sampled_hashes = lowest_hashes(
                    texts.select(text_key().alias("hash")), [], max_texts
                )
                (max_hash,) = sampled_hashes.agg(F.max("hash")).first()
            texts = texts.filter(text_key() <= lit(max_hash))
        build_model = TransientModel if single_use else _fit_distinct
        return cls(
            tuple(build_model(texts.filter(_fold_id() != fold)) for fold in (0, 1))
        )

    def perplexities(self, docs: DataFrame, key: Column) -> DataFrame:
        """Compute out-of-fold perplexities. See ``TrigramModel.perplexities``."""
        models = enumerate(self.halves)
        fold_scores = (
            model.perplexities(docs.filter(_fold_id() == fold), key)
            for fold, model in models
        )
        return reduce(DataFrame.union, fold_scores)


Model = TrigramModel | CrossFittedModel


def score_quality(
    docs: DataFrame, model: Model, percent: int = DEFAULT_KEEP_PERCENT
) -> DataFrame:
    """Return doc_id, text_key, lang, n_words, perplexity, threshold and kept for each input row.

    Each language's threshold is an exact percentile: the lowest perplexity that at least
    ``percent`` percent of its documents don't exceed. Documents at or below it are kept, including
    all ties. A null ``lang`` is treated as a separate language. A text that is null or has no words
    has no perplexity, is excluded from the thresholds and isn't kept. Texts are scored in full,
    without truncation. Duplicate rows get the same score and each counts towards the threshold.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    join_key = xxhash64("doc_id", "text")
    rows = docs.select(
        "doc_id", text_key().alias("text_key"), "lang", join_key.alias("key")
    )
    with without_vectored_reads(docs.sparkSession):
        scores = store(model.perplexities(docs, join_key))
    scored = store(
        join_group_summary(store_with_row_ids(rows, "row"), scores, ["key"], ["row"])
    )
    thresholds = (
        value_counts(scored, "perplexity", ["lang"])
        .filter(100 * (col("n_total") - col("n_before")) >= percent * col("n_total"))
        .groupBy("lang")
        .agg(F.min("perplexity").alias("threshold"))
    )
    return join_null_safe(
        scored, broadcast_if_small(thresholds), ["lang"], "left"
    ).selectExpr(
        "doc_id",
        "text_key",
        "lang",
        "coalesce(n_words, 0) AS n_words",
        "perplexity",
        "threshold",
        "coalesce(perplexity <= threshold, false) AS kept",
    )


def drop_low_quality(
    docs: DataFrame, model: Model, percent: int = DEFAULT_KEEP_PERCENT
) -> DataFrame:
    """Return the rows marked ``kept`` by ``score_quality``, with all input columns."""
    return filter_documents(docs, score_quality(docs, model, percent))
