"""Shards of equal size that keep linked documents together, by balanced label propagation in DataFrame operations only."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINE = 50  # characters from which on a line links the documents that share it
TURNS = 8  # of the propagation
PIECES = 8  # per shard, into which equal texts are cut when they fill more than half a shard
SHARE = 1 << 20  # units in which a hub's draw is counted
HOME = 1000  # nodes that stay side by side when shards are filled up
BANDS = (16.0, 1.0, 0.0)  # times the mean weight, heaviest first, in which unlinked texts fill the shards up


def texts_and_links(docs: DataFrame, shards: int, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame, float]:
    """Documents with their node, links (node, hub) between nodes, and the bytes that a shard should hold.

    Equal texts are one node. Those that fill more than half a shard are cut by document id into
    nodes that share a hub; there are fewer than twice as many such texts as shards. Every line of
    LINE or more characters is a hub for the nodes that hold it.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(line) >= LINE)
    sized = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("crc"),
        F.xxhash64(text).alias("text"), F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line))).alias("lines")).checkpoint()
    even = (sized.agg(F.sum("size")).first()[0] or 0) / shards
    crowds = sized.groupBy("text").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > even / 2)
    crowds = crowds.select("text", F.ceil(F.col("bytes") * PIECES / max(even, 1.0)).alias("pieces"))
    cut = sized.join(F.broadcast(crowds), "text", "left")
    whole = F.col("pieces").isNull()
    piece = F.xxhash64("text", F.pmod(F.xxhash64("id"), F.col("pieces")))
    hubs = F.when(whole, F.col("lines")).otherwise(F.array_append("lines", F.col("text")))
    cut = cut.select("id", "size", "crc", F.when(whole, F.col("text")).otherwise(piece).alias("node"), hubs.alias("hubs"))
    return cut.drop("hubs"), cut.select("node", F.explode("hubs").alias("hub")).distinct(), even


def shard_rooms(labels: DataFrame, even: float) -> DataFrame:
    """Bytes that each shard can take until it reaches the even size, as (to, room); a shard without nodes has no row."""
    return labels.groupBy(F.col("shard").alias("to")).agg(F.greatest(F.lit(0.0), even - F.sum("weight")).alias("room"))


def wanted_moves(links: DataFrame, labels: DataFrame, turn: int, shards: int, even: float) -> DataFrame:
    """Nodes that more of their neighbours' shares draw to another shard, with a rank: most gain per byte first.

    A hub draws by the share of its other nodes that a shard holds. Every second turn, only shards
    with room for the node draw it, so that nodes whose first choice is full gather elsewhere. Half of
    the nodes, drawn anew each turn, stay where they are, so that neighbours don't pass each other.
    Shares are whole numbers and ties go to the same shard for all nodes, so reruns agree.
    """
    here = links.join(labels, "node")
    held = here.groupBy("hub", "shard").agg(F.count("*").alias("held")).withColumnRenamed("shard", "to")
    others = F.col("held") - (F.col("to") == F.col("shard")).cast("long")
    share = F.floor(others * SHARE / (F.col("nodes") - 1))
    pulls = here.join(held, "hub").groupBy("node", "weight", "shard", "to").agg(F.sum(share).alias("pull"))
    if turn % 2:
        open_to = (F.col("to") == F.col("shard")) | (F.coalesce("room", F.lit(even)) >= F.col("weight"))
        pulls = pulls.join(shard_rooms(labels, even), "to", "left").where(open_to)
    most = F.max(F.col("pull") * shards + F.pmod(F.col("to") + turn, F.lit(shards))).alias("most")
    best = pulls.groupBy("node", "weight", "shard").agg(most, F.max(F.when(F.col("to") == F.col("shard"), F.col("pull"))).alias("now"))
    best = best.withColumn("to", F.pmod(F.col("most") - turn, F.lit(shards)).cast("int"))
    gain = F.floor(F.col("most") / shards) - F.coalesce("now", F.lit(0))
    drawn = F.xxhash64("node", F.lit(turn))
    rank = F.floor(4 * F.log2(gain / F.col("weight"))) * 64 + F.pmod(F.shiftright(drawn, 8), F.lit(64))
    return best.where((F.col("to") != F.col("shard")) & (gain > 0) & (F.pmod(drawn, F.lit(2)) == 0)).select("node", "weight", "shard", "to", rank.alias("rank"))


def allowed_moves(moves: DataFrame, labels: DataFrame, even: float) -> DataFrame:
    """The highest-ranked moves between every two shards that quotas leave room for.

    What two shards want to exchange may move both ways; beyond that, a shard takes as much as it
    has room for, shared out by demand. Sums per rank find the lowest rank that still moves.
    """
    ranks = moves.groupBy("shard", "to", "rank").agg(F.sum("weight").alias("bytes"))
    flows = ranks.groupBy("shard", "to").agg(F.sum("bytes").alias("bytes"))
    back = flows.select(F.col("shard").alias("to"), F.col("to").alias("shard"), F.col("bytes").alias("back"))
    same = F.least("bytes", F.coalesce("back", F.lit(0)))
    flows = flows.join(back, ["shard", "to"], "left").join(shard_rooms(labels, even), "to", "left").withColumn("over", F.col("bytes") - same)
    share = F.coalesce(F.try_divide("over", F.sum("over").over(Window.partitionBy("to"))), F.lit(0.0))
    flows = flows.select("shard", "to", (same + share * F.coalesce("room", F.lit(even))).alias("quota"))
    above = F.sum("bytes").over(Window.partitionBy("shard", "to").orderBy(F.desc("rank")))
    lowest = ranks.withColumn("above", above).join(flows, ["shard", "to"]).where("above <= quota").groupBy("shard", "to").agg(F.min("rank").alias("lowest"))
    return moves.join(lowest, ["shard", "to"]).where("rank >= lowest").select("node", "to")


def propagate(links: DataFrame, nodes: DataFrame, shards: int, even: float) -> DataFrame:
    """Shard of every linked node. Nodes start spread by hash and move towards their neighbours turn by turn.

    `home` names the rarest hub of a node, or a part of about HOME of its nodes.
    """
    rarity = F.col("nodes") + F.pmod("hub", F.lit(1 << 20)) / (1 << 20)
    home = F.xxhash64("hub", F.pmod(F.xxhash64("node"), F.ceil(F.col("nodes") / HOME)))
    linked = links.groupBy("node").agg(F.min_by(home, rarity).alias("home")).join(nodes, "node")
    labels = linked.select("node", "weight", "home", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int").alias("shard")).checkpoint()
    for turn in range(TURNS):
        moves = wanted_moves(links, labels.drop("home"), turn, shards, even).checkpoint()
        if moves.isEmpty():
            continue
        allowed = allowed_moves(moves, labels, even)
        labels = labels.join(allowed, "node", "left").select("node", "weight", "home", F.coalesce("to", "shard").alias("shard")).checkpoint()
    return labels


def running_bytes(nodes: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    """Add `upto`: the weight of all nodes of the same `keys` up to this one, ordered by home; no task sums more than a bucket."""
    order = F.pmod(F.xxhash64("home"), F.lit(buckets))
    dealt = nodes.withColumn("bucket", order)
    sums = dealt.groupBy(*keys, "bucket").agg(F.sum("weight").alias("bytes"))
    earlier = F.sum("bytes").over(Window.partitionBy(*keys).orderBy("bucket")) - F.col("bytes")
    sums = sums.select(*keys, "bucket", earlier.alias("earlier"))
    within = F.sum("weight").over(Window.partitionBy(*keys, "bucket").orderBy("home", "node").rowsBetween(Window.unboundedPreceding, 0))
    return dealt.withColumn("within", within).join(sums, [*keys, "bucket"]).withColumn("upto", F.col("earlier") + F.col("within")).drop("bucket", "earlier", "within")


def level(nodes: DataFrame, labels: DataFrame, shards: int, even: float) -> DataFrame:
    """Shard of every node: linked ones keep theirs up to the even size, all others fill the shards up.

    Nodes to place lie side by side, neighbours together, and are cut where a shard's room ends.
    Heavy ones go first, so that light ones even out what is left: shards differ by little more
    than a text of mean size, unless single texts are heavier than a shard.
    """
    count = nodes.count()
    buckets = max(1, math.isqrt(count))
    kept = running_bytes(labels, ["shard"], buckets).where(F.col("upto") <= even).select("node", "weight", "shard").checkpoint()
    homes = labels.select("node", "home")
    free = nodes.join(kept.select("node"), "node", "left_anti").join(homes, "node", "left").withColumn("home", F.coalesce("home", "node")).checkpoint()
    high = float("inf")
    for times in BANDS:
        low = times * even * shards / max(count, 1)
        band = free.where((F.col("weight") > low) & (F.col("weight") <= high))
        high = low
        held = dict(kept.groupBy("shard").agg(F.sum("weight")).collect())
        rooms = [max(0.0, even - float(held.get(shard, 0))) for shard in range(shards)]
        share = (band.agg(F.sum("weight")).first()[0] or 0) / max(sum(rooms), 1.0)
        ends = [share * sum(rooms[: shard + 1]) for shard in range(shards - 1)]
        middle = F.col("upto") - F.col("weight") / 2
        passed = F.size(F.filter(F.array(*[F.lit(end) for end in ends]).cast("array<double>"), lambda end: end < middle))
        placed = running_bytes(band.withColumn("all", F.lit(0)), ["all"], buckets).select("node", "weight", passed.alias("shard"))
        kept = kept.unionByName(placed).checkpoint()
    return kept.select("node", "shard")


def shard_documents(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal all documents over `shards` shards of near-equal bytes, with few links between shards.

    Equal texts go to one shard, unless they fill more than half of it, and documents that share
    long lines go together where sizes allow. Returns one row per row of `docs`: the id, `size`
    (UTF-8 bytes and 1; a null text has none), `text_crc32`, `shard` (from 0) and `slot`, the place in
    the shard, from 0 without gaps, in an order drawn by hash. An empty table gives an empty
    result. Rows that repeat an id stay together; reruns agree.
    """
    placed, links, even = texts_and_links(docs, shards, id_col, text_col)
    nodes = placed.groupBy("node").agg(F.sum("size").alias("weight")).checkpoint()
    hubs = links.groupBy("hub").agg(F.count("*").alias("nodes")).where("nodes > 1")
    links = links.join(hubs, "hub").checkpoint()
    dealt = placed.join(level(nodes, propagate(links, nodes, shards, even), shards, even), "node")

    dealt = dealt.withColumn("order", F.xxhash64("id")).withColumn("bucket", F.pmod("order", F.lit(max(1, math.isqrt(nodes.count())))))
    sums = dealt.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("order", "id", "crc")) - 1
    slots = dealt.withColumn("within", within).join(sums.select("shard", "bucket", earlier.alias("earlier")), ["shard", "bucket"])
    return slots.select(F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard", (F.col("earlier") + F.col("within")).alias("slot"))
