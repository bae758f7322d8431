"""Frequent item pair mining for market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.operators.joins import lookup, semi_join
from lakeprep.operators.windows import with_group_aggregates
from lakeprep.sources.scratch import materialize

# Target block size per shuffle key in the self-join. Baskets with more items are oversized.
ITEMS_PER_BLOCK = 256

# Items in more oversized baskets are flagged is_widespread: too many basket pairs to enumerate.
MAX_LISTED_BASKETS = 16


def find_frequent_pairs(df: DataFrame, block_size: int = ITEMS_PER_BLOCK) -> DataFrame:
    """Find the item pairs that co-occur in at least two baskets.

    Requires non-null ``basket`` and ``item`` columns. Returns ``item_a`` < ``item_b``, their
    co-occurrence count ``shared_baskets``, the per-item counts ``baskets_a`` and ``baskets_b``, and
    the pair's ``lift``. All counts are exact.

    Oversized baskets are not fully self-joined, as that would produce a huge number of pairs that
    occur only once. A frequent pair must also appear in a regular basket or in the intersection of
    two oversized ones. Candidates are generated there, and their remaining co-occurrences are
    counted by intersecting the two items' lists of oversized baskets. Only ``is_widespread`` items,
    which have no such list, are paired directly in every basket.
    """
    with_sizes = with_group_aggregates(
        df.select("basket", "item").distinct(),
        ["basket"],
        size=F.count("*"),
        first=F.min("item"),
    )
    items = materialize(
        with_sizes.withColumn("is_oversized", F.col("size") > block_size)
    )
    item_stats = _compute_item_stats(items)
    frequent_items = lookup(items.filter("size > 1"), item_stats, ["item"]).filter(
        "baskets > 1"
    )
    basket_members = frequent_items.selectExpr(
        "array(basket) AS group",
        "item",
        "size",
        "NOT is_oversized OR is_widespread AS leads",
        "listed IS NOT NULL AS is_listed",
    )
    members = materialize(
        basket_members.unionByName(_oversized_basket_overlaps(item_stats))
    )

    pairs = _count_cooccurrences(members, block_size)
    for suffix in "ab":
        suffixed_stats = item_stats.toDF(
            *(f"{name}_{suffix}" for name in item_stats.columns)
        )
        pairs = lookup(pairs, suffixed_stats, [f"item_{suffix}"])
    shared_oversized_count = F.zeroifnull(
        F.array_size(F.array_intersect("listed_a", "listed_b"))
    )
    total_baskets = item_stats.agg(F.sum("first_in").cast("double")).scalar()
    return (
        pairs.withColumn("shared_baskets", F.col("meetings") + shared_oversized_count)
        .filter("shared_baskets >= 2")
        .select("item_a", "item_b", "shared_baskets", "baskets_a", "baskets_b")
        .withColumn(
            "lift", F.expr("shared_baskets / baskets_a / baskets_b") * total_baskets
        )
    )


def _compute_item_stats(items: DataFrame) -> DataFrame:
    """Compute basket statistics for each item.

    ``baskets`` counts the baskets containing the item, and ``first_in`` those where it is the
    smallest item. ``listed`` holds its oversized baskets, unless ``is_widespread`` is true.
    """
    item_counts = materialize(
        items.groupBy("item").agg(
            F.count("*").alias("baskets"),
            F.expr("count_if(item = first) AS first_in"),
            (F.count_if("is_oversized") > MAX_LISTED_BASKETS).alias("is_widespread"),
        )
    )
    eligible_items = semi_join(
        items.filter("is_oversized"), item_counts.filter("NOT is_widespread"), ["item"]
    )
    basket_lists = eligible_items.groupBy("item").agg(
        F.collect_list("basket").alias("listed")
    )
    return materialize(lookup(item_counts, basket_lists, ["item"]))


def _oversized_basket_overlaps(item_stats: DataFrame) -> DataFrame:
    """Build a ``group`` per pair of oversized baskets from items whose ``listed`` contains both."""
    exploded = item_stats.select("item", "listed", F.explode("listed").alias("one"))
    basket_pairs = exploded.withColumn("other", F.explode("listed")).filter(
        "one < other"
    )
    members = basket_pairs.selectExpr(
        "array(one, other) AS group", "item", "true AS leads", "true AS is_listed"
    )
    return with_group_aggregates(members, ["group"], size=F.count("*")).filter(
        "size > 1"
    )


def _count_cooccurrences(members: DataFrame, block_size: int) -> DataFrame:
    """Pair each member flagged ``leads`` with the rest of its group using a salted self-join.

    Returns candidate pairs with ``meetings``, their co-occurrence count in single-basket groups.
    """
    num_blocks = F.ceil(F.col("size") / block_size)
    left_df = members.filter("leads").withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    right_df = members.withColumn("block", F.pmod(F.xxhash64("item"), num_blocks))
    return (
        left_df.alias("l")
        .join(right_df.hint("merge").alias("o"), ["group", "block"])
        .filter("l.item < o.item OR NOT o.leads")
        .groupBy(
            F.least("l.item", "o.item").alias("item_a"),
            F.greatest("l.item", "o.item").alias("item_b"),
            F.expr("l.is_listed AND o.is_listed AS are_listed"),
        )
        .agg(F.count_if(F.size("group") == 1).alias("meetings"))
        .filter("meetings > 1 OR are_listed")
    )
