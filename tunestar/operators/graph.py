"""Listener-graph analytics: co-listening, communities and song flow.

Co-listening counts shared listeners for every pair of artists that has enough
of them.  Pairs are listed from each listener's artists, so work grows with the
listeners.  The few busiest listeners, who may have played nearly every artist,
are left out of that: they alone cannot give a pair enough shared listeners, so
each artist only carries a mark for every one of them, and the marks that both
artists of a pair have are added to its count.

Communities are connected components, found by star contraction, of the
co-listening graph; song flow is PageRank over the song transition graph.
Both iterate DataFrame steps on numbered nodes, cutting lineage with
``checkpoint()`` in the session's shared folder, and stop when an aggregate
shows convergence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.functions.keys import surrogate_key
from tunestar.functions.text import is_listener, is_play
from tunestar.session import shared_dir

MIN_SHARED = 5
# Listeners at most that artists carry marks for.
MARKS = 16
# Artists of one listener whose pairs one row lists, and pairs that one task counts.
PORTION = 1024
PAIRS_PER_TASK = 4_000_000


def listener_artists(events: DataFrame) -> DataFrame:
    """Distinct (listener, artist) pairs from plays, artist trailing blanks removed."""
    return (
        events.where(is_play() & F.col("artist").isNotNull() & is_listener("userId"))
        .select("userId", F.rtrim("artist").alias("artist"))
        .distinct()
    )


def co_listening_counts(pairs: DataFrame, listing: int, counting: int) -> DataFrame:
    """(artist_a, artist_b, shared) for every pair with a common listener, artist_a < artist_b.

    ``pairs`` are distinct (userId, artist).  Each artist is sent with the greater
    ones of the same listener to one of ``counting`` tasks, which counts all pairs
    of that artist.  A listener's artists are listed in portions by ``listing`` tasks.
    """
    held = pairs.groupBy("userId").agg(F.sort_array(F.collect_list("artist")).alias("held"))
    starts = F.explode(F.sequence(F.lit(0), F.size("held") - 1, F.lit(PORTION))).alias("start")
    portions = held.select("userId", "held", starts).repartition(listing, "userId", "start")
    each = portions.select("held", "start", F.posexplode(F.slice("held", F.col("start") + 1, F.lit(PORTION))).alias("at", "artist_a"))
    greater = F.slice("held", F.col("start") + F.col("at") + 2, F.size("held")).alias("greater")
    placed = each.select("artist_a", greater).where(F.size("greater") > 0).repartition(counting, "artist_a")
    return placed.select("artist_a", F.explode("greater").alias("artist_b")).groupBy("artist_a", "artist_b").agg(F.count(F.lit(1)).alias("shared"))


def shared_listeners(events: DataFrame, min_shared: int) -> tuple[DataFrame, DataFrame]:
    """All artists as (id, artist, n), n being their listeners, and pairs of ids (a, b, shared) with at least ``min_shared`` common ones.

    Ids ascend by listeners: pairs are counted at the artist with fewer, so that
    none has much more to count than others.
    """
    spark = events.sparkSession
    played = listener_artists(events)
    artists = surrogate_key(played.groupBy("artist").agg(F.count(F.lit(1)).alias("n")), "id", ["n", "artist"]).checkpoint()
    # Two artists share at most as many listeners as the smaller has, so
    # artists below the threshold cannot be in any pair: leave them out.
    held = played.join(artists.where(F.col("n") >= min_shared), "artist").select("userId", "id").checkpoint()
    sizes = held.groupBy("userId").agg(F.count(F.lit(1)).alias("n"))
    busiest = [r.userId for r in sizes.orderBy(F.col("n").desc(), "userId").limit(min(max(min_shared - 1, 0), MARKS)).collect()]
    ordinary = ~F.col("userId").isin(busiest)
    marks = F.lit(0).cast("long")
    for place, listener in enumerate(busiest):
        marks = marks + F.when(F.col("userId") == listener, F.lit(1 << place)).otherwise(F.lit(0))
    marked = held.where(~ordinary).groupBy("id").agg(F.sum(marks).alias("marks"))
    # The marks are the low bits of an artist's code.
    codes = held.where(ordinary).join(marked, "id", "left").select(
        "userId", (F.shiftleft("id", MARKS) + F.coalesce("marks", F.lit(0))).alias("artist")
    )
    listed = sizes.where(ordinary).agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = co_listening_counts(codes, tasks, max(tasks, int(listed // PAIRS_PER_TASK)))
    low = F.lit((1 << MARKS) - 1)
    both = F.bit_count(F.col("artist_a").bitwiseAND(F.col("artist_b")).bitwiseAND(low))
    pairs = counts.select(
        F.shiftright("artist_a", MARKS).alias("a"), F.shiftright("artist_b", MARKS).alias("b"), (F.col("shared") + both).alias("shared")
    )
    return artists, pairs.where(F.col("shared") >= min_shared)


def artist_co_listening_pairs(events: DataFrame, min_shared: int = MIN_SHARED) -> DataFrame:
    """Artist pairs with at least ``min_shared`` common listeners, with Jaccard index."""
    artists, pairs = shared_listeners(events, min_shared)
    one = artists.select(F.col("id").alias("a"), F.col("artist").alias("one"), F.col("n").alias("n_one"))
    other = artists.select(F.col("id").alias("b"), F.col("artist").alias("other"), F.col("n").alias("n_other"))
    return pairs.join(one, "a").join(other, "b").select(
        F.least("one", "other").alias("artist_a"),
        F.greatest("one", "other").alias("artist_b"),
        F.col("shared").cast("bigint").alias("shared"),
        (F.col("shared") / (F.col("n_one") + F.col("n_other") - F.col("shared"))).alias("jaccard"),
    )


def _fingerprint(edges: DataFrame) -> tuple:
    """Size and order-free hash of an edge list, to see whether it changed."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) with component the smallest node of its component.

    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst``
    (undirected).  Alternates large-star and small-star steps (Kiveris et
    al., 2014) until the edges are a star around each component's smallest
    node.  Long chains shrink by a constant factor per round, so a path of n
    nodes takes about log n rounds.
    """
    shared_dir(nodes.sparkSession)
    high, low = F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    links = edges.where("src <> dst").select(high, low).distinct().checkpoint()
    before = _fingerprint(links)
    while before[0]:
        both = links.union(links.select("dst", "src"))
        centre = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("centre"))
        large = both.join(centre, "src").where("dst > src").select(F.col("dst").alias("src"), F.col("centre").alias("dst"))
        large = large.distinct().checkpoint()
        centre = large.groupBy("src").agg(F.min("dst").alias("centre"))
        small = large.join(centre, "src").where("dst <> centre").select(F.col("dst").alias("src"), F.col("centre").alias("dst"))
        links = small.union(centre.select("src", "centre")).distinct().checkpoint()
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    labels = links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return nodes.join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def artist_listener_components(events: DataFrame, min_shared: int = MIN_SHARED) -> DataFrame:
    """Artists grouped into communities connected by shared listeners."""
    artists, pairs = shared_listeners(events, min_shared)
    comp = connected_components(artists.select(F.col("id").alias("node")), pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    named = comp.join(artists.select(F.col("id").alias("node"), "artist"), "node")
    sizes = named.groupBy("component").agg(F.min("artist").alias("first"), F.count(F.lit(1)).alias("component_size"))
    return named.join(sizes, "component").select("artist", F.col("first").alias("component"), "component_size")


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-7) -> DataFrame:
    """PageRank over weighted directed ``edges`` (src, dst, w); returns (node, rank).

    Nodes are all endpoints.  Rank held by nodes without outgoing edges is
    spread evenly over all nodes.  Stops when no rank moves by more than
    ``tol`` relative to itself; each round shrinks the distance from the
    fixed point by ``damping``, so it always gets there.

    Edges are kept with numbers for their nodes, placed by source, so a round
    moves only ranks.
    """
    shared_dir(edges.sparkSession)
    tasks = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = edges.persist()
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    nodes = surrogate_key(ends, "id", ["node"]).checkpoint()
    n = nodes.count()
    if n == 0:
        edges.unpersist()
        return nodes.select("node", F.lit(0.0).alias("rank"))
    source, target = nodes.select(F.col("node").alias("src"), F.col("id").alias("from")), nodes.select(F.col("node").alias("dst"), F.col("id").alias("to"))
    links = edges.join(source, "src").join(target, "dst").select("from", "to", "w").repartition(tasks, "from").sortWithinPartitions("from").persist()
    out_w = links.groupBy("from").agg(F.sum("w").alias("w_out"))
    ranks = nodes.select("id").join(out_w.withColumnRenamed("from", "id"), "id", "left").select("id", "w_out", F.lit(1.0 / n).alias("rank")).checkpoint()
    edges.unpersist()
    held = F.sum(F.when(F.col("w_out").isNull(), F.col("rank")))
    dangling = ranks.agg(held).first()[0] or 0.0
    while True:
        shares = ranks.where(F.col("w_out").isNotNull()).select(F.col("id").alias("from"), (F.col("rank") / F.col("w_out")).alias("share"))
        flow = links.join(shares, "from").groupBy(F.col("to").alias("id")).agg(F.sum(F.col("w") * F.col("share")).alias("flow"))
        rank = F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce("flow", F.lit(0.0)) + F.lit(dangling / n))
        ranks = ranks.join(flow, "id", "left").select("id", "w_out", F.col("rank").alias("old"), rank.alias("rank")).checkpoint()
        moved, dangling = ranks.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")), F.coalesce(held, F.lit(0.0))).first()
        if moved < tol:
            links.unpersist()
            return nodes.join(ranks, "id").select("node", "rank")
