"""Near-duplicate document detection using an exact Jaccard similarity join on word n-grams."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    to_json,
    xxhash64,
)

from tillroll.llm.columns import BROADCAST_BYTES, unused_column_name, with_lookup
from tillroll.llm.set_join import BLOCK_TOKENS, JaccardThreshold, link_sets
from tillroll.llm.shingles import (
    SET_KEY,
    filter_candidate_sets,
    set_summary,
    shared_tokens,
)
from tillroll.operators.graph import connected_components
from tillroll.operators.joins import broadcast_if_small
from tillroll.operators.ordering import top_n_per_group
from tillroll.scratch import borrowed_table, materialize, release


def group_near_duplicates(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    block_tokens: int = BLOCK_TOKENS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each input row.

    Each text is split on ASCII whitespace, lowercased (A-Z only) and converted to a set of `n`-word
    shingles. A text with fewer than `n` words is a single shingle. Two rows are linked if their
    Jaccard similarity is at least `threshold`. `component_id` is the smallest id in the row's
    connected component, and `n_links` is the number of other rows directly linked to it.

    Null or blank texts have an empty shingle set and are never linked. Only the text is compared,
    so duplicate rows are linked, but sharing an id does not imply a link. Null ids sort last.
    Other columns are ignored.

    Identical sets are deduplicated before the join, and close copies of a text cost one comparison
    each. Sets with too many unique shingles are pruned up front. Pairs are never shuffled, and
    texts are shuffled only if the candidate text hashes exceed `broadcast_bytes`. Shingles are
    compared by 55-bit hash, and no similar pair is missed.
    """
    groups = _assign_duplicate_groups(
        docs, n, threshold, block_tokens, broadcast_bytes, count_links=True
    )
    return groups.select(
        "row.doc_id",
        col("size").alias("n_shingles"),
        col("leader.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    block_tokens: int = BLOCK_TOKENS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Keep one row per `group_near_duplicates` group, preserving the input columns.

    The row with the smallest id is kept. Ties are broken by a hash of the text, then by a hash of
    the other columns. Rows with null or blank text are always kept.
    """
    leader_flags = (
        _assign_duplicate_groups(
            docs, n, threshold, block_tokens, broadcast_bytes, count_links=False
        )
        .filter(col("n_links") > 0)
        .select(col("row").alias("key"), (col("row") == col("leader")).alias("value"))
        .distinct()
    )
    is_leader_col = unused_column_name(docs)
    flagged = with_lookup(
        docs, is_leader_col, _row_key(), leader_flags, broadcast_bytes
    )
    rank_col = unused_column_name(flagged)
    row_hash = xxhash64(to_json(struct("*")))
    leaders = top_n_per_group(
        flagged.filter(is_leader_col), [_row_key()], [row_hash], 1, rank_col
    )
    return (
        flagged.filter(isnull(is_leader_col))
        .union(leaders.drop(rank_col))
        .drop(is_leader_col)
    )


def _row_key() -> Column:
    """Build a key that sorts by id, nulls last, and distinguishes texts that share an id."""
    text_hash = xxhash64("text").alias("text_hash")
    return struct(isnull("doc_id").alias("no_id"), "doc_id", text_hash)


def _assign_duplicate_groups(
    docs: DataFrame,
    n: int,
    threshold: float,
    block_tokens: int,
    broadcast_bytes: int,
    count_links: bool,
) -> DataFrame:
    """Return each `row` key with its set `size`, group `leader` and `n_links` (see `link_sets`)."""
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError("n must be positive, and the threshold above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    summary = set_summary(docs.sparkSession, n, ratio).alias("set")
    summaries = materialize(
        docs.select(_row_key().alias("row"), summary).select("row", "set.*")
    )
    distinct_sets = materialize(
        summaries.filter(col("size") > 0)
        .groupBy(*SET_KEY, "n_low")
        .agg(F.min("row").alias("node"), count("*").alias("copies"))
    )
    with borrowed_table(
        filter_candidate_sets(summaries, distinct_sets, ratio)
    ) as candidates:
        rows = materialize(summaries.drop("low"), replacing=summaries)
        hashes = broadcast_if_small(
            candidates.select("node.text_hash"), broadcast_bytes
        )
        texts = docs.select("text").join(
            hashes, xxhash64("text") == col("text_hash"), "semi"
        )
        total_shingles = (
            candidates.agg(F.sum(col("size") * col("copies"))).first()[0] or 0
        )
        sets = shared_tokens(texts, total_shingles, rows, n).join(candidates, SET_KEY)
        links = link_sets(sets, JaccardThreshold(ratio), block_tokens, count_links)
    components = connected_components(links.select("node", "partner").dropna())
    leader = coalesce("component", "node").alias("leader")
    n_links = (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links")
    group_lookup = (
        distinct_sets.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(components, "node", "left")
        .filter(n_links > 0)
        .select(struct(*SET_KEY).alias("key"), struct(leader, n_links).alias("value"))
    )
    grouped = with_lookup(
        rows, "group", struct(*SET_KEY), group_lookup, broadcast_bytes
    )
    release(distinct_sets, links, components)
    return grouped.select(
        "row",
        "size",
        coalesce("group.leader", "row").alias("leader"),
        coalesce("group.n_links", lit(0)).alias("n_links"),
    )
