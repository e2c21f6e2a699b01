"""Queries that run each corpus operator on the full tables in a data directory.

Each query returns one result row per input row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size

from tillroll.llm.boilerplate import drop_boilerplate
from tillroll.llm.decontamination import find_contamination
from tillroll.llm.language import fit_language_identifier, identify_language
from tillroll.llm.licenses import scan_licenses
from tillroll.llm.near_duplicates import group_near_duplicates
from tillroll.llm.pieces import encode_pieces
from tillroll.llm.quality import apply_quality_rules, learn_quality_rules
from tillroll.llm.tables import corpus_table, is_in_fold
from tillroll.llm.token_files import read_token_files, write_token_files
from tillroll.llm.tokenizing import BatchTokenizer, tokenizer_file
from tillroll.llm.toxicity import fit_toxicity, score_toxicity
from tillroll.llm.warc import read_warc, write_warc
from tillroll.scratch import create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base and learned rules."""
    docs = corpus_table(spark, data_dir, "documents")
    rules = learn_quality_rules(docs, corpus_table(spark, data_dir, "labels"))
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return apply_quality_rules(docs, rules).select(
        "doc_id", *stat_cols, "base_failed", "kept", "rule"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses named or quoted in each document."""
    scanned = scan_licenses(corpus_table(spark, data_dir, "documents"))
    match_cols = ["n_words", "n_base", "first_word", "last_word"]
    return scanned.select("doc_id", *match_cols, "base_labels", "labels", "score")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. One fifth of the labels are `held_out` for evaluation."""
    docs = corpus_table(spark, data_dir, "documents")
    held_out = is_in_fold(5, 0)
    model = fit_toxicity(
        docs, corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = corpus_table(spark, data_dir, "documents")
    ids = concat_ws(",", col("token_ids").cast("array<string>"))
    return encode_pieces(docs, tokenizer_file(PIECE_MODEL), decode=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids, 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read back the record metadata."""
    warc_dir = create_scratch_folder(spark)
    records = read_warc(
        write_warc(corpus_table(spark, data_dir, "pages"), warc_dir), warc_dir
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with benchmark items and a digest of the matched item ids."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, corpus_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of documents are `held_out` for evaluation."""
    docs = corpus_table(spark, data_dir, "documents")
    held_out = is_in_fold(3, 1)
    predictions = identify_language(
        docs, fit_language_identifier(docs.filter(~held_out))
    )
    prediction_cols = ["lang_pred", "score", "cross_entropy", "rejected"]
    return predictions.select("doc_id", held_out.alias("held_out"), *prediction_cols)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as encoded token ids, then read back each one's location and CRC."""
    output_dir = create_scratch_folder(spark)
    tokenizer = BatchTokenizer(tokenizer_file(WORD_TOKENIZER), by_word=True)
    docs = corpus_table(spark, data_dir, "documents")
    index = write_token_files(docs, output_dir, tokenizer, end_id=1)
    return read_token_files(index, output_dir).drop("token_ids")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and link count at 0.85 Jaccard similarity on 4-word shingles."""
    return group_near_duplicates(
        corpus_table(spark, data_dir, "documents"), n=4, threshold=0.85
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines from each document's text."""
    cleaned = drop_boilerplate(corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_dropped_lines")
