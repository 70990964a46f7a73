"""From raw documents to token ids for training a language model, in five stages.

Every stage takes the documents that the stage before it kept, as Parquet, and
the folder that holds the other tables. ``run`` applies them all.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import bpe
from salesmart.llm.contamination import remove_contaminated
from salesmart.llm.language import UNDETERMINED, learn_languages_and_bounds, nearest_language
from salesmart.llm.near_duplicates import drop_near_copies
from salesmart.llm.secrets import learn_secrets, mask_secrets
from salesmart.session import scratch_dir


def keep_texts_in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set every document's language to the one found in its text, and drop those in none.

    These are texts without a letter, and texts far from all languages, whatever
    language they were said to be in. The labelled documents show which languages there are and
    how near a text in one of them is. Without any, every document that has a letter stays as it is.
    """
    with_letters = docs.where(F.col("text").rlike(r"\p{L}"))
    prototypes, least_scores = learn_languages_and_bounds(docs)
    if not prototypes:
        return with_letters
    return with_letters.withColumn("lang", nearest_language("text", prototypes, least_scores)["lang"]).where(F.col("lang") != UNDETERMINED)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    return drop_near_copies(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth repeats passages of the benchmark."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts; every document stays."""
    masked = mask_secrets(docs, learn_secrets(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Byte-level BPE token ids of every text, packed as little-endian unsigned 32-bit integers."""
    definition = bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = docs.select("doc_id", "lang", "source", bpe.encode("text", definition).alias("token_ids"))
    return encoded.withColumn("n_tokens", bpe.token_count("token_ids"))


STAGES = [
    ("language identification", keep_texts_in_a_language),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secrets", hide_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written and read again."""
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
