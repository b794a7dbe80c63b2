"""Exact edit-distance matching of names without comparing all pairs.

Two operators:

* :func:`one_edit_groups` links names at edit distance at most 1 and labels the connected
  components. Candidates come from single-character deletions: two names of equal length that
  differ by one substitution share the same (deleted position, remainder) key, and a name one
  character longer than another yields the other by one deletion. Each key group is linked as a
  star to its smallest name, so the edges grow with the total length of the names, not with the
  square of any group. Components are found by iterated minimum-label propagation over integer
  name ids.

* :func:`nearest_by_edit_distance` finds, for each query name, the target at the smallest edit
  distance. A target within distance b has a length within b of the query, so targets are
  compared only inside length bands. Bands widen for the queries that found nothing within the
  previous one, ending with a band that holds every target, so the search is exact while most
  queries compare with few targets. Lengths and letters give a distance that two names have at least;
  only pairs for which it is small enough are compared in full. In the last band, the distance to
  the most promising target is the limit, so names much longer than all targets compare with few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.operators.keys import assign_ids
from tapline.session import broadcast_if_small, checkpointed


def _deletion_keys(ids: DataFrame, name: str) -> DataFrame:
    """Every (nid, len, pos, vkey): vkey hashes the name with the character at pos removed.

    Only the 64-bit hash leaves the task, so long names do not multiply the shuffled bytes.
    """
    n = F.length(name)
    positions = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    exploded = ids.select("nid", name, n.alias("len"), F.explode(positions).alias("pos"))
    variant = F.concat(F.substring(name, 1, F.col("pos") - 1), F.substring(name, F.col("pos") + 1, 1 << 30))
    return exploded.select("nid", "len", "pos", F.xxhash64(variant).alias("vkey"))


def one_edit_edges(ids: DataFrame, name: str = "name") -> DataFrame:
    """Edges (a, b) of name ids that connect every pair of names at edit distance 1 (as components).

    Candidates share a deletion key: equal-length names with the same (position, remainder) are
    one substitution apart and are linked as a star to the group's smallest id; a name whose
    remainder equals a shorter name is one deletion from it. Every candidate edge is confirmed
    with the exact edit distance, so a hash collision cannot add a link.
    """
    keys = _deletion_keys(ids, name)
    star = keys.groupBy("len", "pos", "vkey").agg(F.min("nid").alias("hub"))
    substitutions = keys.join(star, ["len", "pos", "vkey"]).where(F.col("nid") != F.col("hub")).select(
        F.col("nid").alias("a"), F.col("hub").alias("b"))
    whole = ids.select(F.col("nid").alias("b"), (F.length(name) + 1).alias("len"), F.xxhash64(name).alias("vkey"))
    indels = keys.join(whole, ["len", "vkey"]).select(F.col("nid").alias("a"), "b")
    candidates = substitutions.unionByName(indels).distinct()
    named = ids.select("nid", name)
    return (
        candidates.join(named.select(F.col("nid").alias("a"), F.col(name).alias("_na")), "a")
        .join(named.select(F.col("nid").alias("b"), F.col(name).alias("_nb")), "b")
        .where(F.levenshtein("_na", "_nb", 1).between(0, 1))
        .select("a", "b")
    )


def connected_labels(nodes: DataFrame, edges: DataFrame, node: str = "name") -> DataFrame:
    """(node, label): label is the smallest node of its connected component.

    Each round takes the smallest label among a node's neighbours and then jumps to the label
    of its label, so long chains converge in logarithmically many rounds.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = nodes.select(F.col(node).alias("a")).distinct().withColumn("label", F.col("a"))
    while True:
        incoming = both.join(labels.select(F.col("a").alias("b"), F.col("label").alias("l")), "b").groupBy("a").agg(
            F.min("l").alias("l"))
        stepped = labels.join(incoming, "a", "left").select(
            "a", "label", F.least(F.col("label"), F.coalesce(F.col("l"), F.col("label"))).alias("next"))
        jumped = stepped.join(
            stepped.select(F.col("a").alias("next"), F.col("next").alias("next2")), "next", "left"
        ).select("a", "label", F.least(F.col("next"), F.coalesce(F.col("next2"), F.col("next"))).alias("next"))
        updated = jumped.select("a", F.col("next").alias("label"), (F.col("next") < F.col("label")).alias("_changed")).checkpoint()
        labels = updated.select("a", "label")
        if updated.where("_changed").isEmpty():
            break
    return labels.select(F.col("a").alias(node), "label")


def one_edit_groups(names: DataFrame, name: str = "name") -> DataFrame:
    """Per distinct name: group_name (smallest name of its component) and group_size.

    Names get ids in code-point order, so the smallest id of a component is its smallest name.
    """
    ids = assign_ids(names.select(name).distinct(), [name], id_col="nid")
    edges = one_edit_edges(ids, name).checkpoint()
    labels = connected_labels(ids.select(F.col("nid").alias(name)), edges, name)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    by_id = ids.select("nid", name)
    return (
        labels.join(sizes, "label")
        .join(by_id.select(F.col("nid").alias(name), F.col(name).alias("_name")), name)
        .join(by_id.select(F.col("nid").alias("label"), F.col(name).alias("group_name")), "label")
        .select(F.col("_name").alias(name), "group_name", "group_size")
    )


def letter_bits(text: Column) -> Column:
    """Which of 32 kinds of letters a text has (lower 32 bits) and which it has more than once (upper 32 bits)."""
    def add(bits: Column, letter: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.ascii(letter), F.lit(32)))
        more = F.when(bits.bitwiseAND(bit) != 0, F.shiftleft(bit, 32)).otherwise(bit)
        return F.when(letter == "", bits).otherwise(bits.bitwiseOR(more))

    return F.aggregate(F.split(text, ""), F.lit(0).cast("long"), add)


def least_distance(length: Column, bits: Column, other_length: Column, other_bits: Column) -> Column:
    """An edit distance that two texts have at least, from their lengths and letter_bits.

    Each letter that only one of them has takes an insertion or a substitution, besides the deletions for the other's greater length.
    """
    lacking, extra = (F.bit_count(a.bitwiseAND(F.bitwise_not(b))) for a, b in ((other_bits, bits), (bits, other_bits)))
    return F.greatest(length - other_length + lacking, other_length - length + extra)


def nearest_by_edit_distance(queries: DataFrame, targets: DataFrame, query: str = "query", target: str = "target",
                             key=None, bands: tuple[int, ...] = (3, 12)) -> DataFrame:
    """For each distinct query: the nearest target and the distance, ties to the smallest target.

    key maps a column to the text that is compared (for example F.lower); by default the text
    itself. Queries with no target at all are absent.
    """
    norm = key or (lambda c: c)
    q = checkpointed(queries.select(query).distinct().select(query, norm(F.col(query)).alias("_qk")).withColumn(
        "_ql", F.length("_qk")).withColumn("_qb", letter_bits(F.col("_qk"))))
    t = targets.select(target).distinct().select(target, norm(F.col(target)).alias("_tk")).withColumn(
        "_tl", F.length("_tk")).withColumn("_tb", letter_bits(F.col("_tk"))).checkpoint()
    stats = t.agg(F.max("_tl").alias("m"), F.count(F.lit(1)).alias("n")).first()
    if not stats["n"]:
        return q.limit(0).select(query, F.lit(None).cast("string").alias(target), F.lit(None).cast("int").alias("distance"))
    longest_target = stats["m"]
    t = broadcast_if_small(t)
    found = None
    remaining = q
    for band in bands:
        band = min(band, max(longest_target, 1))
        best = _best_within(remaining.withColumn("_most", F.lit(band)), t, query, target, band)
        found = best if found is None else found.unionByName(best)
        remaining = remaining.join(best.select(query), query, "left_anti").checkpoint()
    # Every target lies within the last band of every remaining query: the search is exhaustive.
    longest_query = remaining.agg(F.max("_ql")).first()[0]
    if longest_query is not None:
        best = _best_within(remaining.join(_promised(remaining, t, query), query), t, query, target, max(longest_query, longest_target, 1))
        found = found.unionByName(best)
    return found


def _least() -> Column:
    return least_distance(*(F.col(c) for c in ("_ql", "_qb", "_tl", "_tb")))


def _promised(queries: DataFrame, targets: DataFrame, query: str) -> DataFrame:
    """(query, _most): the distance to the target that may be nearest by length and letters; the nearest is no farther."""
    # The bound and the target's checksum share a number, whose minimum is found without sorting all pairs.
    rank = F.shiftleft(_least().cast("long"), 32) + F.crc32("_tk")
    spread = queries.repartition(queries.sparkSession.sparkContext.defaultParallelism)
    first = spread.crossJoin(targets).groupBy(query, "_qk").agg(F.min(rank).alias("_rank"))
    tried = first.withColumn("_sum", F.col("_rank").bitwiseAND(F.lit(0xFFFFFFFF))).join(
        targets.select(F.crc32("_tk").alias("_sum"), "_tk"), "_sum")
    return tried.groupBy(query).agg(F.min(F.levenshtein("_qk", "_tk")).alias("_most"))


def _best_within(queries: DataFrame, targets: DataFrame, query: str, target: str, band: int) -> DataFrame:
    """Nearest target of each query among those within edit distance band and its own _most (queries without one are absent)."""
    width = band + 1
    t_b = targets.select("*", F.explode(F.sequence(
        F.floor((F.col("_tl") - band) / width).cast("int"),
        F.floor((F.col("_tl") + band) / width).cast("int"))).alias("_bucket"))
    # Few long queries can cost most of the comparisons; spread them over the cluster's cores.
    spread_to = queries.sparkSession.sparkContext.defaultParallelism
    q_b = queries.repartition(spread_to).withColumn("_bucket", F.floor(F.col("_ql") / width).cast("int"))
    pairs = (
        q_b.join(t_b, "_bucket")
        .where(_least() <= F.col("_most"))
        .select(query, target, F.levenshtein("_qk", "_tk", band).alias("distance"))
        .where(F.col("distance") >= 0)
    )
    return pairs.groupBy(query).agg(F.min(F.struct("distance", target)).alias("_b")).select(
        query, F.col(f"_b.{target}").alias(target), F.col("_b.distance").alias("distance")).checkpoint()
