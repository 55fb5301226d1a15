"""Jobs that run each operator with its production settings on a directory of tables.

The directory holds ``documents``, ``benchmark`` and ``labels``, each as ``<name>.parquet``. Output
files are written to ``output_dir``, or by default to a new directory in the session's shared one.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2, size

from rinkcast.llm.decontamination import find_contamination
from rinkcast.llm.exact_dedup import DigestIndex, find_exact_duplicates
from rinkcast.llm.language_id import LanguageModel
from rinkcast.llm.licenses import scan_licenses
from rinkcast.llm.line_dedup import deduplicate_lines
from rinkcast.llm.minhash import MinHash
from rinkcast.llm.near_dedup import find_near_duplicates
from rinkcast.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from rinkcast.llm.quality import (
    CrossFittedModel,
    score_quality,
    filter_trusted_documents,
)
from rinkcast.llm.sharding import assign_shards
from rinkcast.llm.simhash import find_similar
from rinkcast.llm.token_files import read_tokens, write_tokens
from rinkcast.llm.tokens import Encoder, get_tokenizer_path
from rinkcast.session import resolve_output_dir

N_SHARDS = 24

# Reference queries in plain DuckDB SQL, used as an independent check of the Spark results.
_SQL = files("rinkcast.llm") / "sql"
CONTAMINATION_SQL = (_SQL / "contamination.sql").read_text("utf-8")
NEAR_DUPLICATES_SQL = (_SQL / "near_copies.sql").read_text("utf-8")
EXACT_DUPLICATES_SQL = (_SQL / "exact_copies.sql").read_text("utf-8")


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are exact or near duplicates of an earlier line."""
    return deduplicate_lines(read_corpus_table(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts."""
    return assign_shards(
        read_corpus_table(spark, data_dir), n_shards=N_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' law",
        "shard",
        "slot",
        "int(null) grown_shard",
    )


def _encode_pieces(docs: DataFrame) -> DataFrame:
    encoder = Encoder(
        docs.sparkSession, get_tokenizer_path("word_bpe_49k.json"), end_id=1
    )
    return tokenize_into_pieces(docs, encoder)


def build_packed_layout(docs: DataFrame) -> DataFrame:
    """Return each document piece's checksum and position in the packed 4,096-token sequences."""
    return pack_pieces(_with_checksum(_encode_pieces(docs)))


def build_packed_sequences(docs: DataFrame) -> DataFrame:
    """Assemble the sequences described by ``build_packed_layout``, including their token ids."""
    return assemble_sequences(pack_pieces(_encode_pieces(docs)))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences, minimizing their number on a best-effort basis."""
    return build_packed_layout(read_corpus_table(spark, data_dir))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and summarize the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_corpus_table(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% similarity over three-word shingles."""
    docs = read_corpus_table(spark, data_dir)
    return find_near_duplicates(docs, MinHash(width=3, percent=85)).drop("text_key")


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint documents over three-word shingles and cluster within Hamming distance 2."""
    clustered = find_similar(read_corpus_table(spark, data_dir), width=3, radius=2)
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return clustered.select("doc_id", fingerprint_hex, "component_id", "kept")


def quality_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and keep flag, using a model of other trusted documents."""
    docs = read_corpus_table(spark, data_dir)
    trusted = filter_trusted_documents(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return score_quality(docs, CrossFittedModel.fit(trusted, single_use=True)).drop(
        "text_key"
    )


def token_output(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as compressed token ids, then read them back and checksum each one."""
    path = f"{resolve_output_dir(spark, output_dir)}/tokens"
    encoder = Encoder(spark, get_tokenizer_path("byte_bpe_50k.json"), end_id=0)
    write_tokens(read_corpus_table(spark, data_dir), path, encoder)
    return _with_checksum(read_tokens(spark, path))


def exact_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all documents into the digest index in two commits and flag which copies to keep."""
    index = DigestIndex.open(
        spark, f"{resolve_output_dir(spark, output_dir)}/digest_index"
    )
    flagged = find_exact_duplicates(
        read_corpus_table(spark, data_dir), index, n_batches=2
    )
    sha256 = lower(F.hex("digest")).alias("text_sha256")
    return flagged.select("doc_id", "keep_id", "group_size", "kept", sha256)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the labels from training."""
    docs = read_corpus_table(spark, data_dir)
    predicted = LanguageModel.fit(docs.filter(~_is_held_out())).predict(docs)
    held_out = _is_held_out().alias("held_out")
    return predicted.select("doc_id", held_out, "lang_pred", "score", "rejected")
