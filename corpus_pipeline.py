"""Pipeline that turns raw documents into clean, tokenized training text.

Each stage takes the session, the previous stage's output, and the input directory. The two
classifiers are trained on that directory's ``documents`` and ``labels`` tables. All stages but the
last only filter rows, so they preserve every column, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from funnelmart.llm.bpe import encode_texts
from funnelmart.llm.corpus import default_tokenizer_file, read_table
from funnelmart.llm.decontamination import drop_contaminated
from funnelmart.llm.quality import (
    extract_text_features,
    drop_low_quality,
    fit_quality_model,
)
from funnelmart.llm.queries import QUALITY_THRESHOLD, TOXICITY_THRESHOLD
from funnelmart.llm.simhash import drop_near_duplicates
from funnelmart.llm.toxicity import drop_toxic, fit_toxicity_model
from funnelmart.session import write_scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality, including those with null text or no words."""
    features_df = extract_text_features(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "features"
    )
    positive_labels_df = read_table(spark, sf_dir, "labels").filter(col("quality") == 1)
    return drop_low_quality(
        docs,
        fit_quality_model(write_scratch(features_df), positive_labels_df),
        QUALITY_THRESHOLD,
    )


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null text is scored as an empty string."""
    training_dfs = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return drop_toxic(docs, fit_toxicity_model(*training_dfs), TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster. Duplicate rows form a cluster, as do texts with no words."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``ids`` and ``n_tokens`` columns. Null text produces no tokens."""
    encoded_df = encode_texts(docs, default_tokenizer_file())
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared scratch storage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_scratch(stage(spark, docs, sf_dir))
    return docs
