"""Builders for small test corpora. All texts are synthetic, including the deliberate edge cases."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  Words ",
    "1 2 3",
    "a\x00b \x1c \x7f",
    "no\N{NO-BREAK SPACE}break\N{NEXT LINE}next\N{LINE SEPARATOR}line\N{IDEOGRAPHIC SPACE}wide",
    "ÉCOLE école e\N{COMBINING ACUTE ACCENT}cole STRAßE ΟΔΟΣ",
    "MİT License \N{KELVIN SIGN}",
    "日本語のテキスト 🍮🍮 \N{ZERO WIDTH NO-BREAK SPACE} \N{REPLACEMENT CHARACTER} 𪚥",
    "▁marked ▁ <s> </s> <unk> <0x41> <|endoftext|>x",
    "a\r\nb\r\na\r\n",
    "x" * 300 + " " * 70 + "=" * 200,
]
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "_work0 _WORK1 row key value size count label score spans items rule matches draw "
    "payload ids token_ids n_words n_lines a.b"
).split()


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate pronounceable pseudo-words. With the default vocabulary, 4-grams rarely repeat."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ra se ti vo zu".split()
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    )


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build the named corpus table, padding short rows with nulls."""
    records = [dict(zip(SCHEMAS[name], row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows)).coalesce(3)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ids starting at 0."""
    return table(spark, "documents", enumerate(texts))


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect `columns` sorted by `doc_id`, as tuples or as scalars for a single column."""
    sorted_rows = sorted(
        df.select("doc_id", *columns).collect(), key=lambda row: row[0]
    )
    return [row[1:] if len(columns) > 1 else row[1] for row in sorted_rows]


def write_corpus(
    output_dir: Path, clashing: bool = False, **rows_by_table: Iterable[Sequence]
) -> str:
    """Write all four corpus tables as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        arrow_table = make_arrow_table(name, rows_by_table.get(name, ()))
        for column in CONFLICTING_COLUMN_NAMES if clashing else ():
            arrow_table = arrow_table.append_column(
                column, pa.repeat("mine", len(arrow_table))
            )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)
