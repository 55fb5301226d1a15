"""Language identification using a nearest-centroid classifier with multiple centroids per language.

Text is lowercased and padded with spaces, and each run of non-letters is collapsed to one space.
It is then encoded as an L2-normalised TF-IDF vector of character 1- to 3-grams, hashed into a fixed
number of features. Centroids are fitted per language with spherical k-means. A text is rejected if
it is much farther from its nearest centroid than that language's training texts of similar length.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    get,
    isnotnull,
    lit,
    struct,
)

from rinkcast.functions.sql_text import collection_literal
from rinkcast.llm.arrays import (
    code_points,
    flat_bytes,
    list_column,
    owners,
    run_bounds,
    spans,
    struct_column,
    text_chunks,
    chunked_text_udf,
)
from rinkcast.llm.frames import unique_column_name, lowest_hashes, text_key

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 16
N_FEATURES = 1 << FEATURE_BITS

# Centroids are broadcast, and take 256 MB at this limit.
MAX_CENTROIDS = 1024

# The rejection threshold, as a fraction of the 5th-percentile similarity of comparable texts.
REJECTION_RATIO = 0.6
_LOW_QUANTILE = 0.05
_MIN_CALIBRATION_TEXTS = 20
_SIMILARITY_STEPS = 200
_N_LENGTH_CLASSES = 32

_K_MEANS_STEPS = 10

_VECTOR_SCHEMA = "struct<features array<int>, weights array<float>>"
_NEAREST_SCHEMA = "struct<language int, similarity double, length_class int>"


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts and collapse non-letter runs to one space; return code points and offsets."""
    data, offsets = flat_bytes(texts)
    raw = data.tobytes()
    padded = [
        f" {raw[span].decode(errors='replace').lower()} " for span in spans(offsets)
    ]
    codes, offsets = code_points(pa.array(padded, pa.large_string()))
    is_letter = np.strings.isalpha(codes.view("<U1"))
    selected = is_letter.copy()
    selected[1:] |= is_letter[:-1]
    selected[offsets[:-1]] = True
    selected = np.flatnonzero(selected)
    return np.where(is_letter, codes, ord(" "))[selected], np.searchsorted(
        selected, offsets
    )


def _count_ngrams(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed n-grams per text; return feature indices, counts, offsets and text lengths."""
    codes, offsets = _normalize_letters(texts)
    lengths = np.diff(offsets)
    row_prefixes = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, lengths
    )
    hashes = np.ones(len(codes) + 1, np.uint32)
    keys = []
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + codes[shift:]) * np.uint32(0x9E3779B1)
        is_valid = (
            row_prefixes[shift:] == row_prefixes[: len(hashes)]
            if shift
            else codes != ord(" ")
        )
        keys.append((row_prefixes[shift:] | hashes >> (32 - FEATURE_BITS))[is_valid])
    keys = np.concatenate(keys)
    keys.sort()
    run_offsets = run_bounds(keys)
    keys = keys[run_offsets[:-1]]
    offsets = np.searchsorted(keys >> FEATURE_BITS, np.arange(len(texts) + 1))
    return (
        (keys & (N_FEATURES - 1)).astype(np.int32),
        np.diff(run_offsets),
        offsets,
        lengths,
    )


def _tfidf_vectors(idf: np.ndarray, texts: pa.Array):
    """Return the output of ``_count_ngrams`` with L2-normalised TF-IDF weights replacing counts."""
    features, counts, offsets, lengths = _count_ngrams(texts)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    row_ids = owners(offsets)
    weights /= np.sqrt(np.bincount(row_ids, weights * weights))[row_ids]
    return features, weights, offsets, lengths


def _cosine_similarities(
    features: np.ndarray,
    weights: np.ndarray,
    offsets: np.ndarray,
    centroids: np.ndarray,
):
    """Return a vector-by-centroid similarity matrix. ``centroids`` has one row per feature."""
    return np.array(
        [weights[span] @ centroids.take(features[span], 0) for span in spans(offsets)]
    )


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(N_FEATURES, np.int64)
    for batch in batches:
        for chunk in text_chunks(batch["text"]):
            counts += np.bincount(
                _count_ngrams(batch["text"][chunk])[0], minlength=N_FEATURES
            )
    features = np.flatnonzero(counts)
    yield pa.record_batch({"feature": features, "n": counts[features]})


def _compute_idf(train_df: DataFrame, n_docs: int) -> np.ndarray:
    partial_counts = train_df.select("text").mapInArrow(
        _count_document_frequencies, "feature long, n long"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    doc_freqs = np.zeros(N_FEATURES)
    doc_freqs[totals["feature"].to_numpy()] = totals["n"].to_numpy()
    return (1 + np.log((1 + n_docs) / (1 + doc_freqs))).astype(np.float32)


def _sparse_vectors(idf: np.ndarray, texts: pa.Array) -> pa.Array:
    features, weights, offsets, _ = _tfidf_vectors(idf, texts)
    features = list_column(features, offsets)
    weights = list_column(weights, offsets)
    return struct_column(features=features, weights=weights)


def _fit_centroids(n_centroids: int, sample: pa.Table) -> pa.Table:
    """Run spherical k-means on one language's sample, initialised from its first vectors."""
    vectors = sample.sort_by("place")["vector"].combine_chunks()
    features, weights = (field.flatten().to_numpy() for field in vectors.flatten())
    offsets = vectors.field("features").offsets.to_numpy()
    row_ids = owners(offsets)
    cluster_ids = np.minimum(np.arange(len(vectors)), n_centroids)
    for _ in range(_K_MEANS_STEPS):
        flat_indices = cluster_ids[row_ids] * N_FEATURES + features
        flat_sums = np.bincount(flat_indices, weights, n_centroids * N_FEATURES)
        sums = flat_sums[: n_centroids * N_FEATURES].reshape(n_centroids, N_FEATURES)
        sums = sums[sums.any(axis=1)]
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        cluster_ids = _cosine_similarities(
            features, weights, offsets, centroids.T.copy()
        ).argmax(axis=1)
    return pa.table({"lang": sample["lang"][:1], "centroids": [centroids.tobytes()]})


def _sample_per_language(train_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts per language, taking the lowest hashes."""
    sample_keys = lowest_hashes(
        train_df.select("lang", text_key().alias("hash")), ["lang"], sample_size
    )
    # Safe to broadcast: at most ``sample_size`` rows for each of a bounded number of languages.
    sample_df = train_df.withColumn("hash", text_key()).join(
        broadcast(sample_keys), ["lang", "hash"]
    )
    return sample_df.select("lang", "place", "text").distinct()


def _find_nearest_centroids(model: dict, texts: pa.Array) -> pa.Array:
    features, weights, offsets, lengths = _tfidf_vectors(model["idf"], texts)
    similarities = _cosine_similarities(features, weights, offsets, model["centroids"])
    return struct_column(
        language=pa.array(
            model["languages"][similarities.argmax(axis=1)], mask=np.diff(offsets) == 0
        ),
        similarity=similarities.max(axis=1).clip(0, 1).astype(np.float64),
        length_class=np.log2(lengths).astype(np.int32),
    )


def _nearest_centroid_column(model: Broadcast) -> Column:
    return chunked_text_udf(
        lambda texts: _find_nearest_centroids(model.value, texts), _NEAREST_SCHEMA
    )("text")


def _similarity_thresholds(histogram: np.ndarray) -> list[float]:
    """Compute one language's minimum accepted similarity for each length class.

    ``histogram`` holds counts by length class and similarity bin. A class with too few texts falls
    back to the nearest class with enough. When extrapolating to shorter texts, the threshold scales
    with the square root of the length, as cosine similarity does.
    """
    class_sizes = histogram.sum(axis=1)
    calibrated_classes = np.flatnonzero(
        class_sizes >= min(_MIN_CALIBRATION_TEXTS, class_sizes.max())
    )
    quantile_bins = (
        histogram.cumsum(axis=1) >= _LOW_QUANTILE * class_sizes[:, None]
    ).argmax(axis=1)
    classes = np.arange(_N_LENGTH_CLASSES)
    nearest_classes = calibrated_classes[
        np.abs(classes[:, None] - calibrated_classes).argmin(axis=1)
    ]
    scale = np.sqrt(2.0 ** np.minimum(classes - nearest_classes, 0))
    return (
        REJECTION_RATIO * quantile_bins[nearest_classes] / _SIMILARITY_STEPS * scale
    ).tolist()


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier: languages, broadcast centroids and thresholds per length class."""

    languages: list[str]
    centroids: Broadcast | None
    floors: list[list[float]]

    @classmethod
    def fit(
        cls, docs: DataFrame, n_centroids: int = 4, sample_per_language: int = 1000
    ) -> "LanguageModel":
        """Fit the model on rows with a non-null ``lang`` and at least one letter in ``text``.

        Clustering uses a sample of at most ``sample_per_language`` distinct texts per language.
        Inverse document frequencies and rejection thresholds use all training rows. Raises
        ``ValueError`` if the languages would need more than ``MAX_CENTROIDS`` centroids in total.
        """
        train_df = docs.select("lang", "text").filter(isnotnull("lang"))
        train_df = train_df.filter(col("text").rlike(r"\p{L}"))
        max_languages = MAX_CENTROIDS // n_centroids
        counts = dict(
            train_df.groupBy("lang").count().limit(max_languages + 1).collect()
        )
        if len(counts) > max_languages:
            raise ValueError(
                f"{n_centroids} centroids each allow at most {max_languages} languages"
            )
        if not counts:
            return cls([], None, [])

        idf = _compute_idf(train_df, sum(counts.values()))
        vector = chunked_text_udf(partial(_sparse_vectors, idf), _VECTOR_SCHEMA)(
            "text"
        ).alias("vector")
        sample_df = _sample_per_language(train_df, sample_per_language).select(
            "lang", "place", vector
        )
        centroids_df = sample_df.groupBy("lang").applyInArrow(
            lambda group: _fit_centroids(n_centroids, group),
            "lang string, centroids binary",
        )
        languages, buffers = zip(*sorted(centroids_df.collect()))
        blocks = [
            np.frombuffer(buffer, np.float32).reshape(-1, N_FEATURES)
            for buffer in buffers
        ]
        language_ids = np.repeat(
            np.arange(len(blocks), dtype=np.int32), [len(block) for block in blocks]
        )
        arrays = {
            "idf": idf,
            "centroids": np.concatenate(blocks).T.copy(),
            "languages": language_ids,
        }
        centroids = docs.sparkSession.sparkContext.broadcast(arrays)
        return cls(
            list(languages),
            centroids,
            _calibrate_thresholds(train_df, list(languages), centroids),
        )

    def _with_verdict(self, docs: DataFrame, output_col: str) -> DataFrame:
        if self.languages:
            docs = docs.withColumn(output_col, _nearest_centroid_column(self.centroids))
            nearest = col(output_col)
            language = get(lit(self.languages), nearest["language"])
            score = nearest["similarity"]
            thresholds = collection_literal(self.floors, "array<array<double>>")
            threshold = get(
                get(thresholds, nearest["language"]), nearest["length_class"]
            )
            rejected = (score < threshold) | (score == 0)
        else:
            language = lit(None)
            score = lit(0.0)
            rejected = ~col("text").rlike(r"\p{L}")
        prediction = struct(
            coalesce(language, lit(UNDETERMINED)).alias("lang_pred"),
            score.alias("score"),
            coalesce(rejected, lit(True)).alias("rejected"),
        )
        return docs.withColumn(output_col, prediction)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, lang_pred, score (cosine similarity, 0 to 1) and rejected for each row.

        Predictions depend only on the text, which is never truncated. Ties go to the language that
        sorts first. A text that is null or has no letters is labelled ``und``, scores 0 and is
        rejected; other rejected texts keep their nearest language. A model with no languages
        predicts ``und`` and accepts any text containing a letter. Duplicate rows are preserved and
        get identical predictions.
        """
        predictions = self._with_verdict(docs.select("doc_id", "text"), "verdict")
        return predictions.select("doc_id", "verdict.*")

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Filter out rejected rows, leaving the rest unchanged."""
        temp_col = unique_column_name(docs, "verdict")
        return (
            self._with_verdict(docs, temp_col)
            .filter(~col(temp_col)["rejected"])
            .drop(temp_col)
        )


def _calibrate_thresholds(
    train_df: DataFrame, languages: list[str], centroids: Broadcast
) -> list[list[float]]:
    """Compute each language's thresholds from the scores of all correctly classified examples."""
    predictions = train_df.select(
        "lang", _nearest_centroid_column(centroids).alias("found")
    )
    predicted_lang = get(lit(languages), "language")
    correct_df = predictions.select("lang", "found.*").filter(
        predicted_lang == col("lang")
    )
    score_bin = floor(col("similarity") * _SIMILARITY_STEPS)
    *indices, counts = (
        correct_df.groupBy("language", "length_class", score_bin)
        .count()
        .toArrow()
        .columns
    )
    histograms = np.zeros((len(languages), _N_LENGTH_CLASSES, _SIMILARITY_STEPS + 1))
    histograms[tuple(axis.to_numpy() for axis in indices)] = counts.to_numpy()
    return [_similarity_thresholds(histogram) for histogram in histograms]
