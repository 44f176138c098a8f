"""Queries that run the operators with production settings on a directory of Parquet tables.

Each query reads full tables and returns one row per input row, or per neighbour, that can be validated
without the document text.
"""

import os
import zlib
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from cropledger.llm import toxicity
from cropledger.llm.decontamination import find_contamination, index_benchmark
from cropledger.llm.language import fit_language_model, identify_language
from cropledger.llm.mixing import mix_sources, repeating_weights
from cropledger.llm.near_duplicates import jaccard_join
from cropledger.llm.neighbours import build_index, nearest_neighbours
from cropledger.llm.sharding import assign_shards
from cropledger.llm.tasks import utf8
from cropledger.llm.token_shards import write_token_shards
from cropledger.llm.warc import read_warc, write_warc
from cropledger.storage.scratch import materialize, scratch_folder

SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
NEIGHBOURS = 20
QUERY_ID_MODULUS = 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def reference_sql(name: str) -> str:
    """Load the reference DuckDB query over the same tables, which the tests use to validate the operators."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text()


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at Jaccard 0.8 on five-word shingles."""
    return jaccard_join(
        read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ).documents


def archived_pages(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read back the record metadata."""
    warc_dir = output_dir or scratch_folder(spark, "warc")
    write_warc(read_table(spark, tables_dir, "pages"), warc_dir)
    return read_warc(spark, warc_dir, with_payloads=False).selectExpr(
        "page_id",
        "payload_bytes",
        "split_part(payload_digest, ':', 2) AS payload_digest",
        "record_type",
        "refers_to",
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's shard and slot under the ``rows`` policy: shard row counts differ by at most one."""
    text = utf8("text")
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    return assign_shards(materialize(docs), SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "home_shard",
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of the documents from training."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", "lang", _in_fold(2, 4).alias("held_out")
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_language(docs.drop("lang"), model).drop("text")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the toxicity of every document, holding out a fifth from training and threshold calibration.

    ``predicted`` uses a threshold of 0.5, and ``rejected`` uses the threshold for the document's language.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = _in_fold(0, 5)
    train_labels, calibration_labels = toxicity.split_labels(
        read_table(spark, tables_dir, "labels").filter(~held_out)
    )
    scored = materialize(
        toxicity.score_toxicity(
            docs, toxicity.fit_toxicity_model(docs, train_labels)
        ).drop("text")
    )
    classified = toxicity.apply_thresholds(
        scored, toxicity.calibrate_thresholds(scored, calibration_labels)
    )
    predicted = (
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    return classified.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix of at most three epochs."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs, repeating_weights(docs, SOURCE_WEIGHTS)).documents.drop(
        "row_key"
    )


def token_checksums(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token shards, then read back each document's location, length and CRC-32.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    shards = write_token_shards(
        read_table(spark, tables_dir, "documents"),
        output_dir or scratch_folder(spark, "tokens"),
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE,
        end_id=END_OF_DOCUMENT,
    )
    return shards.map_documents(
        lambda token_ids: zlib.crc32(token_ids.astype("<u4", copy=False)),
        "ids_crc32 bigint",
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 20, find its 20 nearest neighbours among all other embeddings."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors),
        vectors.filter(col("vec_id") % QUERY_ID_MODULUS == 0),
        NEIGHBOURS,
    )


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how many words of each document are covered by a benchmark 10-gram, and which items match."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return find_contamination(
        docs, index_benchmark(read_table(spark, tables_dir, "benchmark"))
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )
