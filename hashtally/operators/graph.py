"""Graph analytics over hashtag co-occurrence and account mentions.

The co-occurrence graph has a node per tag and an edge between two tags carried by the
same post, weighted by the number of such posts.  Pairs are generated per post from its
sorted distinct tag set (a post with t tags gives t(t-1)/2 pairs) and counted with a
partial aggregation, so the shuffle carries at most one row per pair and task.

The iterative algorithms keep their state as DataFrames and checkpoint it every
round into the shared checkpoint folder, which cuts the lineage and lets a lost
executor recompute at most one round.  Each round is a join and an aggregation whose
size is bounded by the edge count, not by the number of posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashtally.functions.hashtags import MENTIONS_CTE_SQL, tag_set
from hashtally.session import run_folder

DAMPING = 0.85
PAGERANK_TOLERANCE = 1e-10
PAGERANK_MAX_ROUNDS = 200
# Rounds planned together between two checkpoints and convergence checks.
ROUNDS_PER_CHECK = 10
# A run of handle characters after '@' names an account in a post text.
MENTION_PATTERN = "@([A-Za-z0-9_]+)"


def _keep(df: DataFrame) -> DataFrame:
    """Materialise one round's state in the checkpoint folder."""
    return df.checkpoint(eager=True)


def _stored(df: DataFrame) -> DataFrame:
    """Write one round's state as a table and read it back.

    A checkpoint keeps the size that Spark expected of its plan, and joins multiply it, so
    after many rounds the number itself fills the memory; a file's size is real.
    """
    path = run_folder(df.sparkSession, "graph-rounds")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cooccurrence_pairs(tweets: DataFrame) -> DataFrame:
    """``tag_a, tag_b, posts``: posts whose tag set holds both tags, ``tag_a < tag_b``."""
    return pairs_of_sets(tweets.select(tag_set(F.col("text"), F.col("hashtags")).alias("s")))


def pairs_of_sets(sets: DataFrame) -> DataFrame:
    """The pairs of sorted tag sets in column ``s``, counted."""
    pairs = sets.where(F.size("s") >= 2).select(
        F.explode_outer(
            F.expr(
                "flatten(transform(sequence(1, size(s) - 1), i -> "
                "transform(slice(s, i + 1, size(s) - i), b -> named_struct('tag_a', s[i - 1], 'tag_b', b))))"
            )
        ).alias("p")
    ).where(F.col("p").isNotNull())
    return pairs.groupBy("p.tag_a", "p.tag_b").agg(F.count(F.lit(1)).alias("posts"))


def undirected_edges(pairs: DataFrame, min_posts: int = 1) -> DataFrame:
    """``src, dst, weight`` in both directions for pairs with at least ``min_posts``."""
    ways = [F.struct(F.col(a).alias("src"), F.col(b).alias("dst"), F.col("posts").alias("weight"))
            for a, b in (("tag_a", "tag_b"), ("tag_b", "tag_a"))]
    return pairs.where(F.col("posts") >= min_posts).select(F.explode(F.array(*ways)).alias("e")).select("e.*")


def balanced_edges(edges: DataFrame) -> DataFrame:
    """``edges`` with each weight over the product of both nodes' total weights, in whole
    numbers and the same both ways, so that nodes linked to everything don't outweigh close ties."""
    total = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    ends = edges.join(total, "src").join(total.select(F.col("src").alias("dst"), F.col("total").alias("other")), "dst")
    weight = F.col("weight") / (F.least("total", "other").cast("double") * F.greatest("total", "other"))
    return ends.select("src", "dst", F.ceil(weight * 1e12).alias("weight"))


def nodes_of(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component, size``: component is the smallest node reachable (min-label
    propagation until no label changes)."""
    edges = _keep(edges.select("src", "dst"))
    labels = _keep(nodes_of(edges).withColumn("label", F.col("node")))
    while True:
        offers = edges.join(labels.withColumnRenamed("node", "src"), "src").groupBy("dst").agg(
            F.min("label").alias("offer")
        )
        updated = _keep(
            labels.join(offers.withColumnRenamed("dst", "node"), "node", "left").select(
                "node", F.least("label", F.coalesce("offer", "label")).alias("label")
            )
        )
        changed = updated.join(labels, ["node", "label"], "left_anti").limit(1).count()
        labels = updated
        if not changed:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("node", F.col("label").alias("component"), "size")


def pagerank(edges: DataFrame, damping: float = DAMPING, tolerance: float = PAGERANK_TOLERANCE,
             max_rounds: int = PAGERANK_MAX_ROUNDS) -> DataFrame:
    """``node, rank``: the weighted PageRank fixed point of a directed edge list.

    Each node passes ``damping`` of its rank to its out-neighbours in proportion to edge
    weight; nodes without out-edges spread theirs over all nodes; every node receives
    ``(1 - damping) / N``.  Rounds stop when the L1 change falls below ``tolerance``;
    ``max_rounds`` without that is an error.
    """
    # Kept, since several tables are derived from the edges and the edges from all posts.
    edges = _keep(edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")))
    out = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    share = _keep(edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("out")).alias("p")))
    nodes = _keep(nodes_of(edges))
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    sinks = _keep(nodes.join(out.withColumnRenamed("src", "node"), "node", "left_anti"))
    has_sinks = sinks.limit(1).count() > 0
    # Nodes nobody links to receive only the base share; found once, not every round.
    unfed = _keep(nodes.join(edges.select(F.col("dst").alias("node")).distinct(), "node", "left_anti"))
    ranks = _keep(nodes.withColumn("rank", F.lit(1.0 / n)))
    # Without sinks a block of rounds is planned at once and checkpointed once; with
    # sinks every round needs the rank held by sinks first.
    block = 1 if has_sinks else ROUNDS_PER_CHECK
    done = 0
    while done < max_rounds:
        previous = ranks
        for _ in range(block):
            spread = 0.0
            if has_sinks:
                spread = ranks.join(sinks, "node").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0] / n
            received = share.join(ranks.withColumnRenamed("node", "src"), "src").groupBy("dst").agg(
                F.sum(F.col("rank") * F.col("p")).alias("r")
            )
            base = (1.0 - damping) / n + damping * spread
            fed = received.select(F.col("dst").alias("node"), (F.lit(base) + F.lit(damping) * F.col("r")).alias("rank"))
            ranks = fed.unionByName(unfed.withColumn("rank", F.lit(base)))
        ranks = _keep(ranks)
        done += block
        change = ranks.join(previous.withColumnRenamed("rank", "old"), "node").agg(
            F.sum(F.abs(F.col("rank") - F.col("old")))
        ).first()[0]
        if change < tolerance:
            return ranks
    raise RuntimeError(f"ranks still change by {change} after {done} rounds")


def hop_distances(edges: DataFrame, source: str) -> DataFrame:
    """``node, hops``: fewest edges from ``source`` (breadth-first, one round per hop)."""
    edges = _keep(edges.select("src", "dst"))
    frontier = _keep(nodes_of(edges).where(F.col("node") == source).withColumn("hops", F.lit(0)))
    reached = frontier
    hops = 0
    while frontier.limit(1).count():
        hops += 1
        step = edges.join(frontier.select(F.col("node").alias("src")), "src").select(F.col("dst").alias("node"))
        frontier = _keep(step.distinct().join(reached, "node", "left_anti").withColumn("hops", F.lit(hops)))
        reached = _keep(reached.unionByName(frontier))
    return reached.select("node", F.col("hops").cast("int"))


def label_propagation(edges: DataFrame) -> DataFrame:
    """``node, community, size`` by weighted label propagation.

    A node takes the label that its neighbours hold with the largest total weight, if that
    is more than its present label has; ties go to the smallest label.  Each round a random
    half of the nodes may change.  Neighbours that change together can undo each other's gain;
    if the weight between nodes of one label doesn't grow, the round is taken back and only
    nodes without a changing neighbour may change, which always adds weight.  So every round
    or the one after it adds weight, and the rounds must end.
    """
    edges = _stored(edges.where(F.col("src") != F.col("dst")).select("src", "dst", "weight"))
    labels = _stored(nodes_of(edges).withColumn("label", F.col("node")))
    weight, before, turn = -1, None, 0
    while True:
        turn += 1
        votes = edges.join(labels.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node"), "label").agg(
            F.sum("weight").alias("score"))
        own = labels.withColumnRenamed("label", "own")
        best = _stored(votes.join(own, "node").groupBy("node").agg(
            F.min(F.struct((-F.col("score")).alias("neg"), "label")).alias("b"),
            F.max(F.when(F.col("label") == F.col("own"), F.col("score")).otherwise(0)).alias("held")))
        gains = -F.col("b.neg") > F.col("held")
        reached, wishes = best.agg(F.coalesce(F.sum("held"), F.lit(0)), F.count_if(gains)).first()
        draw = F.xxhash64("node", F.lit(turn))
        alone = reached <= weight
        if alone:
            labels, wanted = before
        else:
            weight = reached
            if not wishes:
                break
            wanted = best.where(gains).select("node", F.col("b.label").alias("new"))
        moved = wanted.where(draw % 2 == 0) if not alone and wishes > 1 else wanted
        if alone:
            drawn = wanted.select("node", "new", F.struct(draw.alias("draw"), "node").alias("wish"))
            rivals = edges.join(drawn.select(F.col("node").alias("src"), F.col("wish").alias("other")), "src").groupBy(
                F.col("dst").alias("node")).agg(F.max("other").alias("other"))
            moved = drawn.join(rivals, "node", "left").where(F.col("other").isNull() | (F.col("wish") > F.col("other")))
        before = labels, wanted
        labels = _stored(labels.join(moved.select("node", "new"), "node", "left").select(
            "node", F.coalesce("new", "label").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("node", F.col("label").alias("community"), "size")


def account_key(name: F.Column) -> F.Column:
    """An account's handle-like key: its letters, digits and underscores, lower-cased."""
    return F.lower(F.regexp_replace(name, "[^A-Za-z0-9_]", ""))


def mentioned_accounts(text: F.Column) -> F.Column:
    """The keys of the accounts that a text names, repeats included."""
    names = F.array_join(F.regexp_extract_all(text, F.lit(MENTION_PATTERN), 1), ",")
    return F.array_remove(F.split(F.lower(names), ","), "")


def mention_edges(tweets: DataFrame) -> DataFrame:
    """``src, dst, weight``: how often each author's posts mention or repost an account."""
    posts = tweets.where(F.col("user_name").isNotNull() & F.col("text").isNotNull()).select(
        account_key(F.col("user_name")).alias("src"),
        F.explode_outer(F.regexp_extract_all(F.col("text"), F.lit(MENTION_PATTERN), 1)).alias("handle"),
    ).where(F.col("handle").isNotNull())
    edges = posts.select("src", F.lower("handle").alias("dst")).where(
        (F.length("src") > 0) & (F.col("src") != F.col("dst"))
    )
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight"))


# Reference SQL (DuckDB), used by the tests.
COOCCURRENCE_PAIRS_SQL = MENTIONS_CTE_SQL + """,
sets AS (SELECT DISTINCT post_no, hashtag FROM mentions)
SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, count(*) AS posts
FROM sets a JOIN sets b ON a.post_no = b.post_no AND a.hashtag < b.hashtag
GROUP BY ALL
"""
