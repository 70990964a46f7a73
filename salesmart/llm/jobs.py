"""The operators applied to whole tables, each with a compact result per row.

Every job takes a session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import bpe
from salesmart.llm.chat import join_turns, pack_conversations, unpack_conversations
from salesmart.llm.contamination import find_passages, hit_words, is_contaminated
from salesmart.llm.language import identify_language, learn_languages
from salesmart.llm.lattice import read_vocabulary, score_texts
from salesmart.llm.near_duplicates import near_duplicates
from salesmart.llm.neighbours import nearest_neighbours
from salesmart.llm.quality import GOOD, learn_quality, quality_score
from salesmart.llm.secrets import find_secrets, learn_secrets
from salesmart.llm.turn_repair import repair_conversations
from salesmart.llm.vector_codes import compress_vectors
from salesmart.llm.warc import base32, id_of, read_warc, write_warc
from salesmart.session import scratch_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(id: str, folds: int) -> Column:
    """True for the one fold in ``folds`` that models do not learn from."""
    return F.crc32(F.col(id).cast("string")) % folds == 2


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    definition = bpe.read_definition(_tokenizer_file("byte_bpe_50k.json"))
    ids = _table(spark, folder, "documents").select("doc_id", bpe.encode("text", definition).alias("ids"))
    return ids.select(
        "doc_id",
        bpe.token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids", definition), 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it is the one to keep."""
    return near_duplicates(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, which ones, and whether that is too much."""
    found = find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    documents, held_out = _table(spark, folder, "documents"), _held_out("doc_id", 4)
    prototypes = learn_languages(documents.where(~held_out))
    return identify_language(documents, prototypes).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a subword and a word model, learned from six sevenths of them."""
    vocabulary = read_vocabulary(_tokenizer_file("piece_bpe_32k.model"))
    scored = score_texts(_table(spark, folder, "documents"), vocabulary, ~_held_out("doc_id", 7))
    return scored.select(
        "doc_id", (~F.col("is_training")).alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many the patterns find, and where all of them stand."""
    documents = _table(spark, folder, "documents")
    found = find_secrets(documents, learn_secrets(documents))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    by_pattern = F.filter("secrets", lambda s: s["kind"] != "model")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(by_pattern), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings, among all others, of every one whose id is divisible by 20."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files, each distinct page once, and list what the archive holds."""
    path = scratch_dir(spark, "archive")
    write_warc(_table(spark, folder, "pages"), path)
    records = read_warc(spark, path).withColumn("sha1", F.sha1("payload"))
    stored = F.col("payload").isNotNull()
    return records.select(
        id_of("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("http_length")).cast("long").alias("payload_bytes"),
        F.when(stored, base32("sha1"))
        .otherwise(F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"),
        "record_type",
        id_of("refers_to").alias("refers_to"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations as packs with shared turns once, and digest each as it reads back from them."""
    spark = conversations.sparkSession
    folder = scratch_dir(spark, "conversations")
    join_turns(conversations).write.parquet(f"{folder}/joined")
    joined = spark.read.parquet(f"{folder}/joined")
    pack_conversations(joined).write.parquet(f"{folder}/packs")
    found = unpack_conversations(spark.read.parquet(f"{folder}/packs"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digests = found.select(
        "conversation",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    return joined.select("conv_id", "conversation").join(digests, "conversation").drop("conversation")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from the labels of three quarters of them."""
    documents, held_out = _table(spark, folder, "documents"), _held_out("doc_id", 4)
    ranking = learn_quality(documents, _table(spark, folder, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_score("text", ranking).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def conversation_repairs(conversations: DataFrame) -> DataFrame:
    """Faults of every conversation, and the edits, cost and digest of its cheapest repair."""
    edits = repair_conversations(conversations)
    faults = lambda kind: F.count_if(F.col("fault") == kind).alias(kind)
    line = F.when(F.col("edit") != "D", F.concat("new_role", F.lit(":"), F.coalesce("text", F.lit(""))))
    in_order = F.array_sort(F.collect_list(F.struct("step", "edit", line.alias("line"))))
    found = edits.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn"))).alias("gaps"),
        *map(faults, ("blank", "duplicate", "truncated")), F.count_if(~F.col("follows")).alias("illegal"),
        F.sum("cost").alias("cost"), in_order.alias("edits"))
    return found.select(
        "conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost",
        F.array_join("edits.edit", "").alias("audit"),
        F.sha2(F.array_join("edits.line", "\n"), 256).alias("repaired_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as a 16-byte code, with its error, that of its label, and a digest of the codebooks."""
    codes, books = compress_vectors(_table(spark, folder, "embeddings"), keep=["label"])
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
        "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
