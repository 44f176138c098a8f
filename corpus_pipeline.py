"""Training corpus pipeline: toxicity filtering, deduplication, decontamination, source mixing and sharding.

Each stage takes a session, the previous stage's output and the tables directory. All stages except the
last preserve the input schema, including extra columns, and return an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from cropledger.llm.decontamination import decontaminate, index_benchmark
from cropledger.llm.mixing import mix_sources, apply_mix, repeating_weights
from cropledger.llm.near_duplicates import jaccard_join, keep_representatives
from cropledger.llm.queries import SHARDS, SOURCE_WEIGHTS, read_table
from cropledger.llm.sharding import assign_shards
from cropledger.llm.toxicity import drop_toxic
from cropledger.storage.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold. Null text is scored as empty text."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, with the lowest ``doc_id``. Null and empty texts form one cluster."""
    return keep_representatives(docs, jaccard_join(docs))


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop mostly contaminated documents. Other documents are unchanged."""
    return decontaminate(
        docs,
        index_benchmark(read_table(spark, sf_dir, "benchmark")),
        length_column="n_chars",
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, with up to three copies each. Documents with no words are dropped."""
    return apply_mix(docs, mix_sources(docs, repeating_weights(docs, SOURCE_WEIGHTS)))


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``shard``, ``slot`` and ``home_shard``. Each copy of a document gets its own slot."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
