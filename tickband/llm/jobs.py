"""The corpus jobs: each applies one operator to a whole table of a table folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickband.config import work_dir
from tickband.llm import (
    arc,
    collocations,
    language_id,
    line_chunks,
    mixing,
    near_vectors,
    order_minhash,
    packing,
    page_text,
    periodic_runs,
    prefix_tokens,
    repeats,
    simhash,
)
from tickband.llm.common import table


def tokenizer_path(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's file, by default the word-level BPE one, in ``folder`` or that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Documents with their SimHash fingerprint and the smallest doc_id of their group."""
    found = simhash.near_duplicates(table(spark, table_dir, "documents"), shingle=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def page_articles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.main_text(table(spark, table_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def packed_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    """Documents packed into training sequences of 2048 tokens."""
    return packing.pack(table(spark, table_dir, "documents"), tokenizer_path(), capacity=2048)


LEAST_PASSAGE = 20  # words; shorter repeats, such as the closing lines of two functions, are no copied passage


def documents_without_repeated_chunks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Documents without passages of several lines that occur before."""
    return line_chunks.remove_repeated_chunks(table(spark, table_dir, "documents"), LEAST_PASSAGE)


def edit_fingerprints(spark: SparkSession, table_dir: str) -> DataFrame:
    """Order-sensitive fingerprints of every document, compared with an edited text and the next."""
    return order_minhash.compare_with_edits(table(spark, table_dir, "documents"))


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = table(spark, table_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = language_id.identify(docs, learn_from=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_without_repeats(spark: SparkSession, table_dir: str) -> DataFrame:
    """How much of every document is covered by strings of 200 bytes that occur again."""
    found = repeats.remove_repeats(table(spark, table_dir, "documents"), span=200)
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def stored_payloads(records: DataFrame) -> DataFrame:
    """Length and SHA-256 of the payload of every page in ``read_warc`` output.

    They are taken from the payload itself; only a revisit, which has none, tells them in its header.
    """
    header = lambda name: F.col("headers")[name]
    revisit = header("WARC-Type") == "revisit"
    told = F.regexp_replace(header("WARC-Payload-Digest"), "^sha256:", "")
    return records.where(header("X-Page-Id").isNotNull()).select(
        header("X-Page-Id").cast("long").alias("page_id"),
        F.when(revisit, header("X-Payload-Length").cast("long")).otherwise(F.octet_length("payload")).alias("payload_bytes"),
        F.when(revisit, told).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        header("WARC-Type").alias("record_type"),
        header("X-Refers-To-Page-Id").cast("long").alias("refers_to"),
    )


def converted_archives(archives: DataFrame) -> DataFrame:
    """Convert ARC files to WARC, write them and report every response read back.

    ``archives`` has ``path`` and ``content``; its HTTP responses carry their number in a header field
    ``X-Page-Id``, which also decides which of equal payloads is stored.
    """
    spark = archives.sparkSession
    page_id = F.regexp_extract("http", r"(?mi)^X-Page-Id: (-?\d+)", 1).try_cast("long")
    records = arc.arc_records(archives).withColumn("page_id", page_id)
    folder = f"{work_dir(spark)}/warc"
    extra = {
        "X-Page-Id": F.col("page_id"),
        "X-Refers-To-Page-Id": F.col("refers_to"),
        "X-Payload-Length": F.col("payload_bytes"),
    }
    arc.write_warc(arc.convert(records, first_by="page_id"), folder, extra)
    return stored_payloads(arc.read_warc(spark, folder))


def source_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many words of every document enter a mix of sources weighing 5, 2 and 1 in turn."""
    return mixing.mix(table(spark, table_dir, "documents"), weights=(5, 2, 1), share=1.5, max_epochs=2)


def near_duplicate_embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Embeddings with the number of vectors at cosine 0.95 or more and their group."""
    return near_vectors.near_duplicate_vectors(table(spark, table_dir, "embeddings"), threshold=0.95)


def run_summary(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, its longest run, and digests of all runs and of the collapsed text."""
    found = periodic_runs.find_runs(docs, least=12)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.col3")).alias("period"),
        F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def phrase_collocations(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 2000 most cohesive phrases of each language."""
    return collocations.collocations(table(spark, table_dir, "documents"), longest=5, least=100, top=2000)


def token_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Tokens of every document, whether they exceed a budget of 512, and how many characters stay within it."""
    counts = prefix_tokens.prefix_counts(table(spark, table_dir, "documents"), tokenizer_path(name="byte_bpe_50k.json"))
    over = (F.col("n_tokens") > 512).alias("over_limit")
    return prefix_tokens.longest_within(counts, 512).select("doc_id", "n_bytes", "n_tokens", over, "fitting_chars")
