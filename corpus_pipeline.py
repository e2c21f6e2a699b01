"""Convert raw documents to training token ids: filter, clean, deduplicate, decontaminate, encode.

Each stage consumes the previous stage's output. All but the last preserve the input columns and
update `n_chars` when the text changes. Every stage accepts an empty table and nulls in any
column. Null and empty texts pass through unchanged and produce no token ids. Duplicate rows that
contain words are reduced to one, unless they are so frequent within their source that all their
lines count as boilerplate; in that case they are retained with empty text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from tillroll.llm.boilerplate import drop_boilerplate
from tillroll.llm.columns import with_rewritten_text
from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.pieces import encode_pieces
from tillroll.llm.queries import PIECE_MODEL
from tillroll.llm.tables import corpus_table, is_in_fold
from tillroll.llm.tokenizing import tokenizer_file
from tillroll.llm.toxicity import drop_toxic, fit_toxicity
from tillroll.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model and drop the documents it flags. Hold out 20% of labels for testing."""
    train_labels = corpus_table(spark, sf_dir, "labels").filter(~is_in_fold(5, 0))
    return drop_toxic(docs, fit_toxicity(docs, train_labels))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are frequent within a document's source. No document is dropped."""
    return with_rewritten_text(docs, drop_boilerplate, "source")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per connected component (five-word shingle Jaccard similarity >= 0.8)."""
    return drop_near_duplicates(docs, n=5, threshold=0.8)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove any benchmark passages from the rest."""
    return drop_contaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether they decode to its exact text."""
    return encode_pieces(docs, tokenizer_file(PIECE_MODEL), decode=True).select(
        "doc_id",
        "lang",
        "source",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (col("decoded_text") == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each result to shared storage."""
    docs = corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), replacing=docs)
    return docs
