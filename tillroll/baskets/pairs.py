"""Exact basket co-occurrence counts for item pairs.

A faulty till can skew the data by assigning a large share of all rows to one receipt. Three
optimizations limit the pair explosion for such a basket without changing any count:

* Items too infrequent to reach the minimum count are pruned from the baskets.
* The widest baskets are isolated and encoded as a bitmask per item. If fewer are isolated than
  the minimum count, every frequent pair must also occur in a regular basket. Candidates come
  from the regular baskets, and the number of shared bits is then added to each count.
* Any other large receipt is split into bounded-size blocks, which are paired in separate tasks.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_count,
    bit_or,
    ceil,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    when,
)

from tillroll.functions import filled, sum_or_zero
from tillroll.operators.joins import lookup_join
from tillroll.scratch import materialize
from tillroll.session import shuffle_partitions

BLOCK_SIZE = 256
# Each isolated basket uses one bit of a signed 64-bit integer.
MAX_ISOLATED_BASKETS = 62


@dataclass(frozen=True)
class Baskets:
    """Receipts encoded as sets of item IDs, which sort in the same order as the item names.

    `items` has columns `item`, `item_name`, `receipts` and `wide_bits`, where bit n marks
    membership in the isolated basket with `wide_sizes[n]` items. `blocks` holds all other baskets.
    """

    count: int
    items: DataFrame
    blocks: DataFrame
    wide_sizes: list[int]

    def ordinary_pairs(self) -> DataFrame:
        """Count `joint_receipts` for each item pair `a` < `b`, excluding isolated baskets."""
        subsequent_items = F.slice("items", col("position") + 2, array_size("items"))
        intra_block_pairs = self.blocks.select(
            posexplode("items").alias("position", "a"), "items"
        ).select("a", explode(subsequent_items).alias("b"))
        return (
            intra_block_pairs.union(self._across_blocks())
            .groupBy("a", "b")
            .agg(F.count("*").alias("joint_receipts"))
        )

    def frequent_pairs(self, min_count: int) -> DataFrame:
        """Return the pairs found in at least `min_count` baskets, with details of both items."""
        if len(self.wide_sizes) >= min_count:
            raise ValueError(
                "so many baskets were set aside that they alone could hold a pair"
            )
        is_candidate = col("joint_receipts") + len(self.wide_sizes) >= min_count
        isolated_count = bit_count(col("wide_bits_a").bitwiseAND(col("wide_bits_b")))
        return (
            with_item_details(self.ordinary_pairs().filter(is_candidate), self.items)
            .withColumn("joint_receipts", col("joint_receipts") + isolated_count)
            .filter(col("joint_receipts") >= min_count)
        )

    def _across_blocks(self) -> DataFrame:
        tile_keys = ["receipt_id", "low", "high"]
        replicated = (
            self.blocks.filter(col("block_count") > 1)
            .withColumn("other", explode(sequence(lit(0), col("block_count") - 1)))
            .filter(col("block") != col("other"))
            .withColumns(
                {"low": least("block", "other"), "high": greatest("block", "other")}
            )
        )
        # A tile (block pair) is small but explodes into many rows, so AQE must not coalesce
        # these partitions by size.
        tiles = (
            replicated.repartition(
                shuffle_partitions(replicated.sparkSession), *tile_keys
            )
            .groupBy(*tile_keys)
            .agg(collect_list("items").alias("sides"))
        )
        return (
            tiles.withColumn("x", explode(get("sides", 1)))
            .withColumn("y", explode(get("sides", 0)))
            .select(least("x", "y"), greatest("x", "y"))
        )


def build_baskets(
    records: DataFrame, set_aside: int, min_rows: int = 1, block_size: int = BLOCK_SIZE
) -> Baskets:
    """Group records into baskets, isolating up to `set_aside` of those larger than `block_size`.

    Items with fewer than `min_rows` rows are pruned, but their baskets are still counted.
    """
    entries = records.filter(filled("receipt_id", "item_name")).select(
        "receipt_id", "item_name"
    )
    counts, basket_count, vocab_size = _count_items_and_receipts(
        entries, min_rows, block_size
    )
    vocabulary = counts.dropna(subset="item_name").select("item_name", "rows", "item")
    large_receipts = counts.dropna(subset="receipt_id").select("receipt_id", "rows")
    encoded_items = lookup_join(entries, vocabulary, "item_name").select(
        "receipt_id", "item"
    )
    blocks = _split_into_blocks(encoded_items, large_receipts, vocab_size, block_size)
    ranked_baskets = wide_baskets(blocks, block_size).orderBy(
        desc("width"), "receipt_id"
    )
    isolated_sizes = dict(ranked_baskets.take(min(set_aside, MAX_ISOLATED_BASKETS)))
    wide_bit = lit(0).cast("bigint")
    for bit_index, receipt_id in enumerate(isolated_sizes):
        wide_bit = when(col("receipt_id") == receipt_id, 1 << bit_index).otherwise(
            wide_bit
        )
    items = materialize(
        blocks.select(explode("items").alias("item"), wide_bit.alias("wide_bit"))
        .groupBy("item")
        .agg(F.count("*").alias("receipts"), bit_or("wide_bit").alias("wide_bits"))
        .join(vocabulary.drop("rows"), "item")
    )
    return Baskets(
        basket_count, items, blocks.filter(wide_bit == 0), list(isolated_sizes.values())
    )


def wide_baskets(blocks: DataFrame, block_size: int) -> DataFrame:
    """Return the receipts whose distinct item count (`width`) exceeds `block_size`."""
    return (
        blocks.filter(col("block_count") > 1)
        .groupBy("receipt_id")
        .agg(F.sum(array_size("items")).alias("width"))
        .filter(col("width") > block_size)
    )


def with_item_details(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Join `items` to both sides of each pair, suffixing its columns with `_a` and `_b`."""
    for side in ("a", "b"):
        renamed_columns = [
            side if name == "item" else f"{name}_{side}" for name in items.columns
        ]
        pairs = pairs.join(items.toDF(*renamed_columns), side)
    return pairs


def item_pair_lift(
    records: DataFrame, min_count: int = 3, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute support and lift for the item pairs found in at least `min_count` baskets."""
    baskets = build_baskets(
        records, min_count - 1, min_rows=min_count, block_size=block_size
    )
    pair_count = col("joint_receipts").cast("double")
    return baskets.frequent_pairs(min_count).select(
        col("item_name_a").alias("item_a"),
        col("item_name_b").alias("item_b"),
        "joint_receipts",
        "receipts_a",
        "receipts_b",
        (pair_count / baskets.count).alias("support"),
        (pair_count * baskets.count / col("receipts_a") / col("receipts_b")).alias(
            "lift"
        ),
    )


def _count_items_and_receipts(
    entries: DataFrame, min_rows: int, block_size: int
) -> tuple[DataFrame, int, int]:
    """Count rows per item name and per receipt in a single scan.

    Returns a DataFrame of row counts (`rows`), the total number of receipts and the number of
    frequent items. The DataFrame covers each frequent item, with its `item` ID, and each receipt
    with more than `block_size` rows.
    """
    receipt_id = col("receipt_id")
    item_name = col("item_name")
    count = col("count")
    counts = materialize(
        entries.groupingSets([[receipt_id], [item_name]], receipt_id, item_name)
        .count()
        .filter(item_name.isNull() | (count >= min_rows))
        .groupBy(item_name, when(count > block_size, receipt_id).alias("receipt_id"))
        .agg(F.max(count).alias("rows"), count_if(item_name.isNull()).alias("receipts"))
        .orderBy(item_name, receipt_id)
        .withColumn("item", monotonically_increasing_id())
    )
    return counts, *counts.agg(sum_or_zero("receipts"), F.count(item_name)).first()


def _split_into_blocks(
    encoded_items: DataFrame,
    large_receipts: DataFrame,
    vocab_size: int,
    block_size: int,
) -> DataFrame:
    """Hash each receipt's items into `block_count` blocks, each with a sorted `items` array."""
    max_distinct_items = least("rows", lit(vocab_size + 1))
    return materialize(
        lookup_join(encoded_items, large_receipts, "receipt_id", "left")
        .fillna(1, ["rows"])
        .withColumn("block_count", ceil(max_distinct_items / block_size).cast("int"))
        .groupBy(
            "receipt_id",
            "block_count",
            pmod(F.hash("item"), "block_count").alias("block"),
        )
        .agg(sort_array(collect_set("item")).alias("items"))
    )
