"""Product affinity: baskets, support, co-occurrence and lift.

A basket is a user's whole history of product interactions (views, cart adds,
purchases) with repeats collapsed. For products a < b with c users in common,
n_a and n_b users each and N users with any interaction,

    lift = round((c / N) / ((n_a / N) * (n_b / N)), 2)

in doubles, rounded half up.

How it scales. Interactions are de-duplicated with a map-side partial
aggregation first, so a crawler's millions of rows collapse to its distinct
products before any shuffle. There are far more pairs than interactions, so
pairs are never shuffled to be counted: products are dealt to chunks, and one
task counts all pairs of two chunks from their interactions
(``shared_users``). Interactions carry their product's user count, which
makes lift a matter of each pair row alone. N is a scalar subquery, not a
joined one-row table. The distinct interactions feed several branches, so they
are written once (below ``spark.checkpoint.dir``) and every branch reads that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.functions.draws import draw
from clicktrail.operators.partners import SIDE_COLUMNS, strongest_partners
from clicktrail.operators.shared_users import BOTH, LEFT, RIGHT, count_pairs
from clicktrail.schema import BASKET_EVENT_TYPES

DEFAULT_MAX_CHUNK = 1000
# A task pairs two chunks of the items, about CELL_ROWS rows together.
CELL_ROWS = 8_000_000
MIN_CHUNKS = 8


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once, as Parquet, to the shared checkpoint folder and read it from there (eager)."""
    from clicktrail.sources.tables import shared_dir
    path = shared_dir(df.sparkSession, "materialized")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def user_products(events: DataFrame) -> DataFrame:
    """Distinct (user, product, category) interactions; NULL user and category are values."""
    return (
        events
        .where(F.col("event_type").isin(*BASKET_EVENT_TYPES) & F.col("product_id").isNotNull())
        .select("user_id", "product_id", "category")
        .distinct()
    )


def _active_users(interactions: DataFrame) -> Column:
    """N: distinct user values among the interactions, a NULL user counting as one."""
    return interactions.select("user_id").distinct().agg(F.count(F.lit(1))).scalar()


def product_support(interactions: DataFrame) -> DataFrame:
    """Per product: distinct non-NULL users (under any category) and their share of N."""
    n = _active_users(interactions)
    return (
        interactions.groupBy("product_id")
        .agg(F.count_distinct("user_id").alias("user_count"))
        .select("product_id", "user_count", (F.col("user_count") / n).alias("support"))
    )


def item_pairs(items: DataFrame, item: str, payload: tuple[str, ...] = (),
               max_chunk: int = DEFAULT_MAX_CHUNK) -> DataFrame:
    """Users in common for every unordered pair of items sharing at least one user.

    ``items`` holds distinct rows of (user_id, item, *payload) with non-NULL
    users. Pairs are rows r, s of one user with r.item < s.item; the result has
    ``<col>_a`` / ``<col>_b`` for the item and payload columns and
    ``co_occurrence_count``.
    """
    if max_chunk < 1:
        raise ValueError("max_chunk must be at least 1")
    names = [item, *payload]
    rows = items.where(F.col("user_id").isNotNull() & F.col(item).isNotNull()).select("user_id", *names)
    chunks = max(MIN_CHUNKS, -(-2 * rows.count() // CELL_ROWS))
    own = F.pmod(F.xxhash64(item), F.lit(chunks)).cast("int")
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    side = F.when(F.col("_own") == F.col("_other"), BOTH).when(F.col("_own") < F.col("_other"), LEFT).otherwise(RIGHT)
    cells = (
        rows.withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
        .select((high * (high + 1) / 2 + low).cast("int").alias("cell"), side.alias("side"), "user_id", *names)
        .repartitionById(chunks * (chunks + 1) // 2, "cell")
    )
    types = {f.name: f.dataType for f in rows.schema}
    schema = T.StructType([T.StructField(f"{c}_{x}", types[c]) for x in "ab" for c in names]
                          + [T.StructField("co_occurrence_count", T.LongType())])
    return cells.mapInArrow(lambda batches: count_pairs(batches, names, max_chunk * max_chunk), schema)


def with_user_counts(interactions: DataFrame) -> DataFrame:
    """Add to every interaction its product's ``user_count``, which the pairs then carry along."""
    return interactions.join(product_support(interactions).select("product_id", "user_count"), "product_id")


def product_cooccurrence(interactions: DataFrame, max_chunk: int = DEFAULT_MAX_CHUNK) -> DataFrame:
    """Users in common per (product_a, category_a, product_b, category_b), product_a < product_b.

    Interactions ``with_user_counts`` give pairs with both products' counts,
    ``user_count_a`` and ``user_count_b``.
    """
    carried = [c for c in ("user_count",) if c in interactions.columns]
    pairs = item_pairs(interactions, "product_id", ("category", *carried), max_chunk)
    return pairs.select(
        F.col("product_id_a").alias("product_a"), F.col("category_a"),
        F.col("product_id_b").alias("product_b"), F.col("category_b"),
        "co_occurrence_count", *[f"{c}_{side}" for c in carried for side in "ab"],
    )


def _lift(c: Column, n_a: Column, n_b: Column, n: Column) -> Column:
    return F.round((c / n) / ((n_a / n) * (n_b / n)), 2)


def pairs_with_lift(cooccurrence: DataFrame, interactions: DataFrame) -> DataFrame:
    """Attach lift to co-occurrence rows, using support over the same interactions.

    Pairs that carry the user counts are not joined with anything.
    """
    n = _active_users(interactions)
    if "user_count_a" not in cooccurrence.columns:
        support = product_support(interactions).select("product_id", "user_count")
        for side in "ab":
            cooccurrence = cooccurrence.join(support.toDF(f"product_{side}", f"user_count_{side}"), f"product_{side}")
    return cooccurrence.select(
        "product_a", "category_a", "product_b", "category_b", "co_occurrence_count",
        _lift(F.col("co_occurrence_count"), F.col("user_count_a"), F.col("user_count_b"), n).alias("lift"))


def product_pairs(events: DataFrame, max_chunk: int = DEFAULT_MAX_CHUNK, ordered: bool = True) -> DataFrame:
    """Product pairs with co-occurrence count and lift, highest lift first (no limit).

    ``ordered=False`` skips the final global sort (a range shuffle) for
    consumers that do not need the order, such as the top-k ranking.
    """
    interactions = materialize(with_user_counts(materialize(user_products(events))))
    pairs = pairs_with_lift(product_cooccurrence(interactions, max_chunk), interactions)
    if not ordered:
        return pairs
    return pairs.orderBy(F.col("lift").desc(), "product_a", "category_a", "product_b", "category_b")


def top_pairs_per_product(pairs: DataFrame, k: int = 5, salts: int = 16) -> DataFrame:
    """For every product, its ``k`` strongest partners by lift ('often bought together').

    Ranking is by lift, then co-occurrence (both descending), then partner id,
    partner category and the product's own category (ascending, NULL first).
    Every partition of the pairs first keeps the best k of each product. Of
    those the top k is taken in two rounds: first within (product, salt) groups, the
    salt being a hash of the partner, then over the at most ``k * salts``
    survivors of each product, so a best seller paired with the whole catalogue
    is never ranked in one task.
    """
    types = {f.name: f.dataType for f in pairs.schema}
    pair_columns = ["product_a", "category_a", "product_b", "category_b", "co_occurrence_count", "lift"]
    schema = T.StructType([T.StructField(name, types[c]) for name, c in zip(SIDE_COLUMNS, pair_columns)])
    sides = pairs.select(*pair_columns).mapInArrow(lambda batches: strongest_partners(batches, k), schema)
    order = [F.col("lift").desc(), F.col("co_occurrence_count").desc(),
             F.col("partner_id").asc_nulls_first(), F.col("partner_category").asc_nulls_first(),
             F.col("own_category").asc_nulls_first()]
    salted = sides.withColumn("_salt", draw(salts, F.col("partner_id"), F.col("partner_category")))
    first = (
        salted
        .withColumn("_r", F.row_number().over(Window.partitionBy("product_id", "_salt").orderBy(*order)))
        .where(F.col("_r") <= k)
    )
    ranked = first.withColumn("rank", F.row_number().over(
        Window.partitionBy("product_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "product_id", F.col("rank").cast("int"), "partner_id", "partner_category",
        "co_occurrence_count", "lift")


def category_pairs(events: DataFrame, max_chunk: int = DEFAULT_MAX_CHUNK) -> DataFrame:
    """Users holding both categories of each pair, with lift over category baskets."""
    baskets = (
        events
        .where(F.col("event_type").isin(*BASKET_EVENT_TYPES)
               & F.col("user_id").isNotNull() & F.col("category").isNotNull())
        .select("user_id", "category")
        .distinct()
    )
    baskets = materialize(baskets)
    n = baskets.select(F.count_distinct("user_id")).scalar()
    support = baskets.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    pairs = item_pairs(baskets, "category", (), max_chunk)
    sa = support.select(F.col("category").alias("category_a"), F.col("n").alias("n_a"))
    sb = support.select(F.col("category").alias("category_b"), F.col("n").alias("n_b"))
    return pairs.join(sa, "category_a").join(sb, "category_b").select(
        "category_a", "category_b", "co_occurrence_count",
        _lift(F.col("co_occurrence_count"), F.col("n_a"), F.col("n_b"), n).alias("lift"),
    )


def approx_product_pairs(events: DataFrame, fraction: float = 0.25,
                         max_chunk: int = DEFAULT_MAX_CHUNK) -> DataFrame:
    """Pairs with co-occurrence and lift estimated from a deterministic sample of users.

    For catalogues where exact pairs explode: a user is kept when a hash of its
    id falls below ``fraction``, so the same users are kept on every run and a
    basket is never cut. Counts are scaled by 1 / fraction; lift is a ratio of
    shares and is estimated from the sample as is.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    scale = 1_000_000
    kept = materialize(user_products(events).where(
        F.col("user_id").isNull() | (draw(scale, F.col("user_id"), "sample") < int(fraction * scale))))
    pairs = pairs_with_lift(product_cooccurrence(with_user_counts(kept), max_chunk), kept)
    return pairs.select(
        "product_a", "category_a", "product_b", "category_b",
        (F.col("co_occurrence_count") / F.lit(fraction)).alias("co_occurrence_estimate"),
        "lift",
        F.lit(float(fraction)).alias("sample_fraction"),
    )
