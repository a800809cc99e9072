"""Score toxicity with a bidirectional gated recurrent network and attention pooling.

The network is trained on a bounded sample of labelled documents and broadcast. Tasks then score
every overlapping window of every document without a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from funnelmart.llm.batches import Texts, map_texts
from funnelmart.llm.corpus import text_or_empty
from funnelmart.llm.toxicity_model import NetworkSettings, ToxicityModel, train_network
from funnelmart.session import create_small_df, write_scratch


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> pa.Table:
    """Sample distinct, untruncated texts in hash order, within per-class count and byte limits."""
    text = text_or_empty()
    hashed_df = docs.select("doc_id", text.alias("text"), xxhash64(text).alias("hash"))
    candidates_df = write_scratch(
        hashed_df.select("doc_id", "hash", octet_length("text").alias("bytes"))
        .join(labels.select("doc_id", "toxic").distinct(), "doc_id")
        .drop("doc_id")
        .distinct()
    )
    selected = []
    for label in (0, 1):
        remaining_bytes = max_bytes
        for row in (
            candidates_df.filter(col("toxic") == label).orderBy("hash").take(max_texts)
        ):
            if row.bytes <= remaining_bytes:
                remaining_bytes -= row.bytes
                selected.append((row.hash, label))
    selected_df = broadcast(
        create_small_df(docs.sparkSession, selected, "hash long, toxic int")
    )
    sample_df = hashed_df.join(selected_df, "hash").drop("doc_id").distinct()
    sample_table = sample_df.withColumn("text", make_valid_utf8("text")).toArrow()
    return sample_table.sort_by([("hash", "ascending"), ("toxic", "ascending")])


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_texts: int = 2000,
    sample_bytes: int = 4 << 20,
    settings: NetworkSettings = NetworkSettings(),
) -> ToxicityModel:
    """Train on documents joined by ``doc_id`` to ``labels``, whose ``toxic`` column is 1 or 0.

    Each class contributes at most ``sample_texts`` distinct texts and ``sample_bytes`` bytes. Null
    labels and null ids are ignored. A model trained with no toxic text scores everything near 0.
    """
    sample = _sample_labelled_texts(docs, labels, sample_texts, sample_bytes)
    texts = Texts.from_arrow(sample["text"].combine_chunks())
    return train_network(texts, np.array(sample["toxic"], np.int64), settings)


def toxicity(spark: SparkSession, model: ToxicityModel) -> Column:
    """Return the probability that the full ``text`` is toxic.

    A text that is null or has no words is scored as a single window of padding.
    """
    broadcast_model = spark.sparkContext.broadcast(model)
    return map_texts(
        spark, lambda texts: pa.array(broadcast_model.value.score(texts)), "double"
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score column."""
    return docs.withColumn("toxicity", toxicity(docs.sparkSession, model))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows with a toxicity score below ``threshold``, otherwise unchanged."""
    return docs.filter(toxicity(docs.sparkSession, model) < threshold)
