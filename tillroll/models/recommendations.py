"""Item recommendations for a basket at checkout, based on association rules."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    inline,
    isnull,
    least,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from tillroll.baskets.pairs import build_baskets
from tillroll.functions import filled, sale_date
from tillroll.operators.joins import broadcast_if_small, join_totals
from tillroll.operators.ordering import top_n_per_group, with_running_totals
from tillroll.scratch import materialize
from tillroll.session import shuffle_partitions

MIN_JOINT_RECEIPTS = 3
# Pseudo-count that smooths confidence towards item popularity, so rare antecedents do not overfit.
PRIOR_BASKETS = 50
# Sentinel antecedent that matches every basket. Item names are never empty, so none can collide.
ANY_BASKET = ""

_PAGE_SIZE = 256


@dataclass(frozen=True)
class Recommender:
    """Recommender whose `rules` rank items by confidence (`chance`) per antecedent (`cue`)."""

    rules: DataFrame

    @classmethod
    def fit(cls, records: DataFrame) -> "Recommender":
        """Learn rules for item pairs that co-occur on at least `MIN_JOINT_RECEIPTS` receipts."""
        baskets = build_baskets(records, set_aside=MIN_JOINT_RECEIPTS - 1)
        pairs = baskets.frequent_pairs(MIN_JOINT_RECEIPTS)

        def build_rule(lhs: str, rhs: str) -> Column:
            prior = PRIOR_BASKETS * col(f"receipts_{rhs}") / baskets.count
            confidence = (col("joint_receipts") + prior) / (
                col(f"receipts_{lhs}") + PRIOR_BASKETS
            )
            return struct(
                col(f"item_name_{lhs}").alias("cue"),
                col(f"item_name_{rhs}").alias("item_name"),
                confidence.alias("chance"),
            )

        baseline = baskets.items.select(
            lit(ANY_BASKET), "item_name", col("receipts") / baskets.count
        )
        rules = pairs.select(
            inline(array(build_rule("a", "b"), build_rule("b", "a")))
        ).union(baseline)
        order_by = [desc("chance"), "item_name"]
        return cls(
            materialize(with_running_totals(rules, ["cue"], order_by, place=lit(1)))
        )

    def offers(self, basket_items: DataFrame, count: int = 5) -> DataFrame:
        """Generate candidate recommendations as `receipt_id`, `item_name` and `chance` rows.

        A basket of n items excludes at most n entries from an antecedent's ranking, so only the
        top n + `count` ranks are needed. They are fetched in pages that double in size. The
        `ANY_BASKET` rules are joined on rank, so that hot key is never used as a shuffle key.
        """
        depths = basket_items.groupBy("receipt_id").agg(
            (F.count("*") + count).alias("depth")
        )
        # These rows have a large fan-out, so their partitions must not be coalesced by size.
        num_partitions = shuffle_partitions(basket_items.sparkSession)
        is_popularity_rule = col("cue") == ANY_BASKET
        pair_rules = self.rules.filter(~is_popularity_rule).withColumn(
            "page", length(F.bin("place"))
        )
        pair_candidates = (
            join_totals(basket_items.toDF("receipt_id", "cue"), depths, "receipt_id")
            .repartition(num_partitions, "receipt_id", "cue")
            .withColumn("page", explode(sequence(lit(1), length(F.bin("depth")))))
            .join(broadcast_if_small(pair_rules), ["cue", "page"])
        )
        start = col("first_place")
        popularity_candidates = (
            depths.withColumn(
                "first_place", explode(sequence(lit(1), "depth", lit(_PAGE_SIZE)))
            )
            .repartition(num_partitions, "receipt_id", start)
            .withColumn(
                "place",
                explode(sequence(start, least("depth", start + _PAGE_SIZE - 1))),
            )
            .join(broadcast_if_small(self.rules.filter(is_popularity_rule)), "place")
        )
        return (
            pair_candidates.unionByName(popularity_candidates, allowMissingColumns=True)
            .filter(col("place") <= col("depth"))
            .select("receipt_id", "item_name", "chance")
        )

    def suggest(self, basket_items: DataFrame, count: int = 5) -> DataFrame:
        """Return the top `suggestions` per receipt, given distinct `receipt_id`, `item_name` rows.

        An item's score is its highest confidence across the basket's antecedents.
        """
        candidates = (
            self.offers(basket_items, count)
            .groupBy("receipt_id", "item_name")
            .agg(F.max("chance").alias("chance"))
            .join(basket_items, ["receipt_id", "item_name"], "left_anti")
        )
        order_by = [desc("chance"), "item_name"]
        ranked_items = sort_array(collect_list(struct("position", "item_name")))
        suggestions = (
            top_n_per_group(candidates, ["receipt_id"], order_by, count, "position")
            .groupBy("receipt_id")
            .agg(ranked_items["item_name"].alias("suggestions"))
        )
        receipts = basket_items.select("receipt_id").distinct()
        return receipts.join(suggestions, "receipt_id", "left").select(
            "receipt_id", coalesce("suggestions", array()).alias("suggestions")
        )


def basket_recommendations(
    records: DataFrame, cutoff: date, count: int = 5
) -> DataFrame:
    """Train before `cutoff` and evaluate by holding out each test basket's last item by name."""
    train, test = _split_receipts(records, cutoff)
    held_out = test.groupBy("receipt_id").agg(F.max("item_name").alias("item_name"))
    basket_items = materialize(
        test.distinct().join(held_out, test.columns, "left_anti")
    )
    return held_out.join(
        Recommender.fit(train).suggest(basket_items, count), "receipt_id"
    ).select(
        "receipt_id",
        col("item_name").alias("hidden_item"),
        "suggestions",
        array_contains("suggestions", col("item_name")).alias("hit"),
    )


def _split_receipts(records: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split the items on dated receipts into train (before `cutoff`) and test (on or after)."""
    receipt_date = F.min(sale_date())
    held_out = (
        records.filter(filled("receipt_id"))
        .groupBy("receipt_id")
        .agg(
            when(isnull(receipt_date), "undated").when(receipt_date >= cutoff, "later")
        )
        .toDF("receipt_id", "period")
        .dropna()
    )
    items = records.filter(filled("receipt_id", "item_name")).select(
        "receipt_id", "item_name"
    )
    tagged = materialize(
        items.join(broadcast_if_small(materialize(held_out)), "receipt_id", "left")
    )
    train = tagged.filter(isnull("period"))
    test = tagged.filter(col("period") == "later")
    return train.drop("period"), test.drop("period")
