"""Jobs that run each corpus operator over the full tables in an input directory.

Jobs that train a model exclude one fold of the documents from training and flag it as ``held_out``.
Jobs with large outputs return digests instead, which can be used to compare runs.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from funnelmart.llm.bpe import decode_ids, encode_texts
from funnelmart.llm.corpus import default_tokenizer_file, in_fold, read_table
from funnelmart.llm.decontamination import build_contamination_report
from funnelmart.llm.embeddings import cluster_embeddings
from funnelmart.llm.language import fit_language_model, identify_languages
from funnelmart.llm.licenses import scan_licenses
from funnelmart.llm.quality import (
    extract_text_features,
    fit_quality_model,
    score_quality,
)
from funnelmart.llm.sharding import write_shards
from funnelmart.llm.simhash import cluster_by_simhash
from funnelmart.llm.token_store import read_token_store, write_token_store
from funnelmart.llm.toxicity import fit_toxicity_model, score_toxicity
from funnelmart.session import new_scratch_path, write_scratch

EOS_TOKEN_ID = 2
SHARD_BYTES = 64 << 20
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7

# Equivalent DuckDB queries for the jobs that can be expressed in plain SQL.
BENCHMARK_OVERLAP_SQL = (files(__package__) / "sql/benchmark_overlap.sql").read_text()
EMBEDDING_DUPLICATES_SQL = (
    files(__package__) / "sql/embedding_duplicates.sql"
).read_text()


def _documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "documents")


def _threshold_scores(
    scored_df: DataFrame, score_col: str, held_out: Column, threshold: float
) -> DataFrame:
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        col(score_col).alias("score"),
        (col(score_col) >= threshold).cast("int").alias("predicted"),
    )


def token_planes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write all token ids as compressed planes and return each document's offset and checksum."""
    path = new_scratch_path(spark)
    write_token_store(
        _documents(spark, input_dir), path, default_tokenizer_file(), EOS_TOKEN_ID
    )
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def language_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, flagging low-margin predictions as ``rejected``."""
    docs = _documents(spark, input_dir)
    held_out = in_fold(4, 2)
    return identify_languages(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("best_language").alias("lang_pred"),
        "score",
        "margin",
        (col("language") != col("best_language")).alias("rejected"),
    )


def hash_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the documents to shards of at most 64 MiB of text and return the shard assignments."""
    sharded = write_shards(
        _documents(spark, input_dir), new_scratch_path(spark), SHARD_BYTES
    )
    return sharded.select(
        "doc_id", "n_bytes", "shard_id", "shard_depth", "shard_bytes", "oversized"
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity with a recurrent network applied to all of its windows."""
    docs = _documents(spark, input_dir)
    held_out = in_fold(3, 1)
    model = fit_toxicity_model(
        docs, read_table(spark, input_dir, "labels").filter(~held_out)
    )
    return _threshold_scores(
        score_toxicity(docs, model), "toxicity", held_out, TOXICITY_THRESHOLD
    )


def embedding_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster the embeddings within each label, linking pairs with cosine similarity >= 0.93."""
    return cluster_embeddings(
        read_table(spark, input_dir, "embeddings"), threshold=0.93
    )


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    benchmark = read_table(spark, input_dir, "benchmark")
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return build_contamination_report(_documents(spark, input_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def simhash_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster documents whose SimHashes of four-word shingles are within Hamming distance 4."""
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    clusters = cluster_by_simhash(
        _documents(spark, input_dir), shingle_words=4, radius=4
    )
    return clusters.withColumn("fingerprint", fingerprint_hex)


def bpe_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and decoded text."""
    tokenizer_file = default_tokenizer_file()
    encoded = encode_texts(_documents(spark, input_dir), tokenizer_file).select(
        "doc_id", "ids"
    )
    return decode_ids(encoded, tokenizer_file).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on trusted and unlabelled documents."""
    held_out = in_fold(5, 0)
    features_df = extract_text_features(_documents(spark, input_dir))
    features_df = write_scratch(features_df.select("doc_id", "features"))
    trusted = read_table(spark, input_dir, "labels").filter(col("quality") == 1)
    model = fit_quality_model(features_df.filter(~held_out), trusted)
    return _threshold_scores(
        score_quality(features_df, model), "quality", held_out, QUALITY_THRESHOLD
    )


def license_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the license phrases and notices found in each document."""
    return scan_licenses(_documents(spark, input_dir)).select(
        "doc_id",
        "n_words",
        col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        array_join("phrase_labels", ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )
