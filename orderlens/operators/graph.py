"""The bought-together product graph.

Two products are linked when some order has lines of both; the weight of a
link is the number of orders that have both.  Components are found
without listing product pairs: every product is linked to the smallest one of
each of its orders, and these links are contracted.

Rank (a damped random walk over shared orders) is computed from the same
incidence: the walk's step into product p sums, over the orders o holding
p, the walk shares of o's other products, so each round is again two
aggregations over the (order, product) rows and no pair is ever listed.
Orders too large for one task are cut into parts by a hash of the product.

Neighbour counts are exact: pairs are listed only inside orders of at most
``LISTED_ORDER_LIMIT`` products; larger orders count as whole product sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.components import connected_components
from orderlens.session import ensure_checkpoint_dir, reloaded

# Products of one order above which neighbour lists are not spelled out
# (an order with k products has k * (k - 1) neighbour pairs).
LISTED_ORDER_LIMIT = 200

# Products below which the per-step walk shares (one id and one double per
# product) are broadcast; above it they are joined by a shuffle.
BROADCAST_PRODUCTS = 500_000

# Products of one order per part: a larger order is split into parts by a
# hash of the product, so no task holds all of a very large order.
ORDER_PART_ROWS = 100_000

# Very large orders whose part counts are broadcast; above it, joined by a shuffle.
BROADCAST_SPLIT_ORDERS = 100_000


def incidence(items: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) rows."""
    return items.select("order_id", "product_id").distinct()


def product_components(items: DataFrame) -> DataFrame:
    """Per product: the smallest product id of its component, its size and its orders."""
    edges = reloaded(incidence(items), "incidence")
    smallest = edges.groupBy("order_id").agg(F.min("product_id").alias("low"))
    links = edges.join(smallest, "order_id").where("product_id <> low").select("product_id", "low").distinct()
    found = connected_components(links)
    products = edges.select("product_id").distinct()
    labels = products.join(found, products["product_id"] == found["node"], "left").select(
        "product_id", F.coalesce("component", "product_id").alias("component_id")
    )
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    placed = smallest.join(labels, smallest["low"] == labels["product_id"])
    orders = placed.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_orders"))
    return (
        labels.join(sizes, "component_id")
        .join(orders, "component_id")
        .select("product_id", "component_id", "component_size", "component_orders")
    )


def split_incidence(edges: DataFrame, part_rows: int = ORDER_PART_ROWS) -> tuple[DataFrame, DataFrame]:
    """The incidence keyed by (order_id, _part), and one row per key with its order's product count.

    Orders of at most ``part_rows`` products are one part; a larger order is
    cut into ``ceil(size / part_rows)`` parts by a hash of the product id.
    Both results are hash-partitioned on (order_id, _part) and checkpointed,
    so later joins on that key move only the smaller side.
    """
    sizes = edges.groupBy("order_id").agg(F.count(F.lit(1)).alias("_size"))
    split = sizes.where(F.col("_size") > part_rows).select(
        "order_id", F.ceil(F.col("_size") / F.lit(part_rows)).cast("int").alias("_parts")
    )
    if split.count() <= BROADCAST_SPLIT_ORDERS:
        # Checked just above: at most that many rows of an id and a count.
        split = F.broadcast(split)
    keyed = (
        edges.join(split, "order_id", "left")
        .select(
            "order_id",
            "product_id",
            F.pmod(F.xxhash64("product_id"), F.coalesce("_parts", F.lit(1))).cast("int").alias("_part"),
        )
        .repartition("order_id", "_part")
        .checkpoint()
    )
    parts = (
        keyed.select("order_id", "_part")
        .distinct()
        .join(sizes, "order_id")
        .repartition("order_id", "_part")
        .checkpoint()
    )
    return keyed, parts


def neighbour_counts(sized: DataFrame, listed_order_limit: int = LISTED_ORDER_LIMIT) -> DataFrame:
    """Per product of ``sized``: the exact number of distinct other products it shares an order with.

    Neighbours met in orders of at most ``listed_order_limit`` products are
    listed (at most that many per incidence row).  Larger orders are never
    spelled out pair by pair: a product's neighbours there are the union U of
    the large orders it is in, whose size is the order's product count when
    it is in one, and otherwise is counted once per distinct set of large
    orders (products in the same set share the count).  Listed neighbours
    already in U are found by a semi-join on (neighbour, large order) and
    not counted twice.  Sets of large orders are keyed by three sums of
    independent 31-bit hashes of their order ids plus their size, so two
    different sets share a key with a chance far below 2**-80.
    """
    small = sized.where(F.col("_size") <= listed_order_limit).select("order_id", "product_id")
    partner = small.select("order_id", F.col("product_id").alias("neighbour"))
    listed = (
        small.join(partner, "order_id")
        .where(F.col("product_id") != F.col("neighbour"))
        .select("product_id", "neighbour")
        .distinct()
    )
    exact = listed.groupBy("product_id").agg(F.count(F.lit(1)).cast("bigint").alias("_listed"))

    large = sized.where(F.col("_size") > listed_order_limit).select("order_id", "product_id", "_size")
    low31 = F.lit(0x7FFFFFFF)
    sets = large.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.max("_size").alias("_largest"),
        F.sum(F.xxhash64("order_id").bitwiseAND(low31)).alias("_h1"),
        F.sum(F.shiftright(F.xxhash64("order_id"), 33)).alias("_h2"),
        F.sum(F.hash("order_id").bitwiseAND(low31)).alias("_h3"),
    )
    key = ["_orders", "_h1", "_h2", "_h3"]
    multi = sets.where(F.col("_orders") > 1)
    set_orders = large.join(multi.select("product_id", *key), "product_id").select(*key, "order_id").distinct()
    union_sizes = (
        set_orders.join(large.select("order_id", F.col("product_id").alias("member")), "order_id")
        .select(*key, "member")
        .distinct()
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_union"))
    )
    covered = sets.join(union_sizes, key, "left").select(
        "product_id", F.coalesce("_union", "_largest").cast("bigint").alias("_union")
    )
    in_large = large.select("product_id", "order_id")
    beside = listed.join(covered.select("product_id"), "product_id", "left_semi")
    inside = (
        beside.join(in_large, "product_id")
        .join(
            in_large.select(F.col("product_id").alias("neighbour"), "order_id"),
            ["neighbour", "order_id"],
            "left_semi",
        )
        .select("product_id", "neighbour")
        .distinct()
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("_inside"))
    )
    products = sized.select("product_id").distinct()
    return (
        products.join(exact, "product_id", "left")
        .join(covered, "product_id", "left")
        .join(inside, "product_id", "left")
        .select(
            "product_id",
            F.when(
                F.col("_union").isNotNull(),
                F.col("_union") - 1 + F.coalesce("_listed", F.lit(0)) - F.coalesce("_inside", F.lit(0)),
            )
            .otherwise(F.coalesce("_listed", F.lit(0)))
            .cast("bigint")
            .alias("degree"),
        )
    )


def _link_sums(edges: DataFrame, values: DataFrame, products: int, split_orders: int) -> DataFrame:
    """Per product p: the sum over its links q of w(p, q) * x(q), from per-product ``_x``.

    Over the incidence this is the sum over p's orders o of S(o) - x(p),
    S(o) being the sum of x over o's products, with no product pair listed.
    While values are broadcast, ``edges`` are shuffled once, by (order_id, _part), and
    then each task's sums per product; the ``split_orders`` orders of several
    parts (``_split``) add these up.
    """
    if products <= BROADCAST_PRODUCTS:
        # One id and one double per product, bounded by the check above.
        values = F.broadcast(values)
    joined = edges.join(values, "product_id")
    spread = joined.withColumn("_s", F.sum("_x").over(Window.partitionBy("order_id", "_part")))
    if split_orders:
        totals = joined.where("_split").groupBy("order_id").agg(F.sum("_x").alias("_whole"))
        if split_orders <= BROADCAST_SPLIT_ORDERS:
            totals = F.broadcast(totals)
        spread = spread.join(totals, "order_id", "left").withColumn("_s", F.coalesce("_whole", "_s"))
    return spread.groupBy("product_id").agg(F.sum(F.col("_s") - F.col("_x")).alias("_ax"))


def product_rank(
    items: DataFrame,
    damping: float = 0.85,
    relative_tolerance: float = 5e-4,
    max_steps: int = 500,
    listed_order_limit: int = LISTED_ORDER_LIMIT,
    part_rows: int = ORDER_PART_ROWS,
) -> DataFrame:
    """Per product: its rank under a damped random walk over shared orders, and its neighbour count.

    From product q the walk moves to a neighbour p with probability
    w(q, p) / W(q), w being the orders with both and W(q) the sum of q's link
    weights; a product without neighbours jumps to any product, and with
    probability ``1 - d`` the walk jumps anywhere.  The ranks sum to 1.

    Both kinds of jump land on every product alike, so the rank is
    ``u / sum(u)`` where u solves ``u - d * A (u / W) = 1``, A being the
    link weights; products without neighbours have u = 1.  With
    ``u = sqrt(W) * z`` this is ``(I - d * S) z = 1 / sqrt(W)`` for the
    symmetric S = W^-1/2 A W^-1/2, whose eigenvalues lie in [-1, 1], so the
    system is positive definite with eigenvalues in [1 - d, 1 + d] and is
    solved by conjugate gradients: each step is one product by A (a join
    and two aggregations over the incidence, written to the checkpoint
    folder) and one aggregation over the products, and the error shrinks by
    about 0.56 per step at d = 0.85 against 0.85 for repeated walk steps.

    Steps stop on a proven bound.  Before stopping, the true residual
    ``b - (I - d S) z`` is computed afresh; its length over ``1 - d`` bounds
    the error of z, hence of every u(p) (times sqrt(W(p))) and of sum(u)
    (times sqrt(sum W)), and stepping ends only once these keep every rank
    within ``relative_tolerance`` of its exact value.
    """
    spark = items.sparkSession
    ensure_checkpoint_dir(spark)
    edges, parts = split_incidence(incidence(items), part_rows)
    sized = edges.join(parts, ["order_id", "_part"])
    nodes = reloaded(
        sized.groupBy("product_id").agg(F.sum(F.col("_size") - 1).alias("_weight")),
        "rank-nodes",
    )
    n, linked, total_weight = nodes.agg(
        F.count(F.lit(1)), F.count(F.when(F.col("_weight") > 0, 1)), F.sum("_weight")
    ).first()
    if n == 0:
        return nodes.select("product_id", F.lit(0.0).alias("rank"), F.lit(0).cast("bigint").alias("degree"))
    d = float(damping)
    # An order of one product links nothing.
    linking = (
        sized.where(F.col("_size") > 1)
        .select("order_id", "_part", "product_id", (F.col("_size") > part_rows).alias("_split"))
        .checkpoint()
    )
    split_orders = linking.where("_split").select("order_id").distinct().count()
    root_w = F.sqrt(F.col("_weight"))

    def times_h(state: DataFrame, vector: str, out: str) -> DataFrame:
        """``state`` with ``out`` = (I - d S) applied to column ``vector``."""
        ax = _link_sums(linking, state.select("product_id", (F.col(vector) / root_w).alias("_x")), linked, split_orders)
        return (
            state.join(ax, "product_id", "left")
            .withColumn(out, F.col(vector) - F.lit(d) * F.coalesce("_ax", F.lit(0.0)) / root_w)
            .drop("_ax")
        )

    def error_bound(state: DataFrame, residual_norm: float) -> float:
        """Largest relative rank error given the residual length, from the state's z."""
        e = residual_norm / (1 - d)
        u = root_w * F.col("_z")
        u_low = F.greatest(F.lit(1.0), u - root_w * F.lit(e))
        worst, total = state.agg(F.max(root_w * F.lit(e) / u_low), F.sum(u)).first()
        total_low = max(float(n), (n - linked) + (total or 0.0) - (total_weight or 0) ** 0.5 * e)
        share = (float(total_weight or 0) ** 0.5) * e / total_low
        if share >= 1:
            return float("inf")
        return ((worst or 0.0) + share) / (1 - share)

    state = nodes.where(F.col("_weight") > 0).select(
        "product_id", "_weight", F.lit(0.0).alias("_z"), (1 / root_w).alias("_r"), (1 / root_w).alias("_p")
    )
    rr = nodes.where(F.col("_weight") > 0).agg(F.sum(1 / F.col("_weight"))).first()[0] or 0.0
    steps = 0
    while linked and rr > 0:
        if steps >= max_steps:
            raise RuntimeError(f"ranks still changing after {max_steps} steps")
        steps += 1
        current = reloaded(times_h(state, "_p", "_q"), "rank-step")
        # The step sizes, and from the previous z a guess of the error bound.
        pq, rq, qq, reach, total_u = current.agg(
            F.sum(F.col("_p") * F.col("_q")),
            F.sum(F.col("_r") * F.col("_q")),
            F.sum(F.col("_q") * F.col("_q")),
            F.max(root_w / F.greatest(F.lit(1.0), root_w * F.col("_z"))),
            F.sum(root_w * F.col("_z")),
        ).first()
        alpha = rr / pq
        next_rr = max(rr - 2 * alpha * rq + alpha * alpha * qq, 0.0)
        beta = next_rr / rr
        new_r = F.col("_r") - F.lit(alpha) * F.col("_q")
        state = current.select(
            "product_id",
            "_weight",
            (F.col("_z") + F.lit(alpha) * F.col("_p")).alias("_z"),
            new_r.alias("_r"),
            (new_r + F.lit(beta) * F.col("_p")).alias("_p"),
        )
        rr = next_rr
        e = rr**0.5 / (1 - d)
        total_low = max(float(n), (n - linked) + (total_u or 0.0) - float(total_weight or 0) ** 0.5 * e)
        share = float(total_weight or 0) ** 0.5 * e / total_low
        if share >= 1 or ((reach or 0.0) * e + share) / (1 - share) >= relative_tolerance / 2:
            continue
        # Predicted done: check against the true residual, and restart from it if short.
        fixed = reloaded(times_h(state.select("product_id", "_weight", "_z"), "_z", "_hz"), "rank-check")
        true_r = (1 / root_w) - F.col("_hz")
        true_rr = fixed.agg(F.sum(true_r * true_r)).first()[0] or 0.0
        if error_bound(fixed, true_rr**0.5) < relative_tolerance:
            state = fixed
            break
        state = fixed.select("product_id", "_weight", "_z", true_r.alias("_r"), true_r.alias("_p"))
        rr = true_rr
    ranks = nodes.join(state.select("product_id", "_z"), "product_id", "left").select(
        "product_id", F.when(F.col("_weight") > 0, root_w * F.col("_z")).otherwise(F.lit(1.0)).alias("_u")
    )
    total = ranks.agg(F.sum("_u")).first()[0]
    degrees = neighbour_counts(sized, listed_order_limit)
    return ranks.join(degrees, "product_id").select(
        "product_id", (F.col("_u") / F.lit(total)).alias("rank"), "degree"
    )


def pair_support(items: DataFrame, listed_order_limit: int = LISTED_ORDER_LIMIT) -> DataFrame:
    """Pairs of different products bought in at least two common orders.

    Per pair a < b: support (orders with both), confidence_ab (support over
    the orders with a) and lift (support times all orders, over the product
    of the orders with a and with b); sorted by support, then the pair.

    A product in only one order is in no such pair, so it is dropped first.
    Inside orders of at most ``listed_order_limit`` remaining products,
    pairs are listed (at most that many per order line).  Larger orders are
    never expanded pair by pair on their own: a pair found only in large
    orders is in two of them, so it is listed from the products two large
    orders share, and each such pair is a result row.  Each candidate's
    support then counts its small orders from the listing and its large
    orders by a semi-join on (product, order).
    """
    lines = items.select("order_id", "product_id")
    all_orders = lines.select("order_id").distinct().count()
    edges = lines.where(F.col("product_id").isNotNull()).distinct()
    per_product = edges.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    kept = edges.join(per_product.where(F.col("_orders") >= 2), "product_id", "left_semi")
    sizes = kept.groupBy("order_id").agg(F.count(F.lit(1)).alias("_size"))
    sized = kept.join(sizes, "order_id")

    small = sized.where(F.col("_size") <= listed_order_limit).select("order_id", F.col("product_id").alias("product_a"))
    listed = (
        small.join(small.withColumnRenamed("product_a", "product_b"), "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("_small"))
    )

    large = sized.where(F.col("_size") > listed_order_limit).select("order_id", "product_id")
    shared = (
        large.withColumnRenamed("order_id", "_first")
        .join(large.withColumnRenamed("order_id", "_second"), "product_id")
        .where(F.col("_first") < F.col("_second"))
    )
    overlap = shared.select("_first", "_second", F.col("product_id").alias("product_a"))
    from_large = (
        overlap.join(overlap.withColumnRenamed("product_a", "product_b"), ["_first", "_second"])
        .where(F.col("product_a") < F.col("product_b"))
        .select("product_a", "product_b")
        .distinct()
    )
    candidates = listed.select("product_a", "product_b").unionByName(from_large).distinct()
    in_large = (
        candidates.join(large.withColumnRenamed("product_id", "product_a"), "product_a")
        .join(large.withColumnRenamed("product_id", "product_b"), ["product_b", "order_id"], "left_semi")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("_large"))
    )
    counts_a = per_product.select(F.col("product_id").alias("product_a"), F.col("_orders").alias("_with_a"))
    counts_b = per_product.select(F.col("product_id").alias("product_b"), F.col("_orders").alias("_with_b"))
    return (
        candidates.join(listed, ["product_a", "product_b"], "left")
        .join(in_large, ["product_a", "product_b"], "left")
        .select(
            "product_a",
            "product_b",
            (F.coalesce("_small", F.lit(0)) + F.coalesce("_large", F.lit(0))).cast("bigint").alias("support"),
        )
        .where(F.col("support") >= 2)
        .join(counts_a, "product_a")
        .join(counts_b, "product_b")
        .select(
            "product_a",
            "product_b",
            "support",
            (F.col("support") / F.col("_with_a")).cast("double").alias("confidence_ab"),
            (F.col("support") * F.lit(all_orders) / (F.col("_with_a") * F.col("_with_b"))).cast("double").alias("lift"),
        )
        .orderBy(F.col("support").desc(), "product_a", "product_b")
    )
