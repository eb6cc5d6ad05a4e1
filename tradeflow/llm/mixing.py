"""Mixing sources to target weights by entropy balancing, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
MOST = 3  # copies of a document, and of a source's words
TURNS = 24
GROUP = 1000  # documents of one source and size that are ranked together


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words each source should give, from rows (key, source, words).

    Sources by code point, null last, weigh 1, 2, 3, repeating. A target stops at MOST times
    the source's words, and what is over goes to the others by weight: all targets are
    min(MOST * words, weight * share), with one share that makes them add up to all words.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    filled = Window.orderBy(F.col("ratio"), F.col("source").asc_nulls_last())
    earlier = filled.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0))
    weighed = sizes.withColumn("weight", 1 + (F.row_number().over(named) - 1) % 3).withColumn("ratio", MOST * F.col("words") / F.col("weight"))
    share = (F.sum("words").over(everything) - MOST * before("words")) / (F.sum("weight").over(everything) - before("weight"))
    shared = weighed.withColumn("share", share).withColumn("share", F.max("share").over(everything))
    return shared.select("key", "words", F.least(MOST * F.col("words").cast("double"), F.col("weight") * F.col("share")).alias("target"))


def tilted_rate(tilt: Column, feature: Column) -> Column:
    """How often a document is taken: exponential in its size, never over MOST."""
    return F.least(F.lit(float(MOST)), F.exp(F.least(tilt * feature, F.lit(10.0))))


def step_tilts(classes: DataFrame, state: DataFrame) -> DataFrame:
    """One Newton step for all sources at once; `off` is how far each was from its target before it.

    A source's state goes through the grouping with its key. Joining it back to the sums would
    need it twice, and the plan would double with every step.
    """
    feature = F.col("size") / F.col("mean")
    rate = tilted_rate(F.col("tilt"), feature)
    words = F.col("n") * F.col("size") * rate
    slope = F.when(rate < MOST, words * feature).otherwise(0.0)
    sums = classes.join(state, "key").groupBy(state.columns).agg(F.sum(words).alias("got"), F.sum(slope).alias("slope"))
    short = F.col("got") < F.col("target")
    bracket = sums.withColumn("low", F.when(short, F.col("tilt")).otherwise(F.col("low"))).withColumn("high", F.when(short, F.col("high")).otherwise(F.col("tilt")))
    newton = F.col("tilt") + (F.col("target") - F.col("got")) / F.when(F.col("slope") > 0, F.col("slope"))
    inside = (newton > F.col("low")) & (newton < F.col("high"))
    stepped = bracket.withColumn("off", F.abs(F.col("target") - F.col("got")) / F.col("target")).withColumn("tilt", F.when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2))
    return stepped.drop("got", "slope")


def solve_tilts(classes: DataFrame, targets: DataFrame) -> DataFrame:
    """Tilt per source under which the expected words meet the target.

    Maximum entropy under a constraint on words gives rates exp(tilt * size); the tilt is the
    root of the dual's gradient, which only grows with it. Newton steps run for all sources at
    once over the counts per size; a step that leaves the bracket found so far halves it instead.
    """
    mean = classes.groupBy("key").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    state = targets.join(mean, "key").where("target > 0").select("key", "target", "words", "mean", F.lit(-1e4).alias("low"), F.lit(1e4).alias("high"), F.log(F.col("target") / F.col("words")).alias("tilt"))
    state = state.checkpoint()
    for turn in range(1, TURNS + 1):
        state = step_tilts(classes, state.drop("off"))
        if turn % 4 == 0:
            state = state.checkpoint()  # the plan would grow with every turn
            if state.where("off > 1e-4 and target < 2.9999 * words").isEmpty():
                break
    return state.select("key", "target", "mean", "tilt")


def round_classes(classes: DataFrame, tilts: DataFrame) -> DataFrame:
    """Whole copies for all documents of each source and size, so that a source's words come near its target.

    Going from long to short documents, the fractions of the rates add up, and each full one
    is a copy. What is then missing or over is made up by documents no longer than it, three times.
    """
    down = Window.partitionBy("key").orderBy(F.desc("size"))
    source = Window.partitionBy("key")
    rate = F.when(F.col("target") >= 2.9999 * F.sum(F.col("n") * F.col("size")).over(source), float(MOST)).otherwise(tilted_rate(F.col("tilt"), F.col("size") / F.col("mean")))
    table = classes.join(tilts, "key").withColumn("wanted", rate * F.col("n"))
    table = table.withColumn("sum", F.sum("wanted").over(down)).withColumn("copies", F.floor(F.col("sum") + 0.5) - F.floor(F.coalesce(F.lag("sum").over(down), F.lit(0.0)) + 0.5))
    table = table.withColumn("copies", F.greatest(F.lit(0), F.least(F.col("copies"), MOST * F.col("n"))))
    for _ in range(3):
        table = table.withColumn("missing", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source))
        room = F.when(F.col("size") > F.abs("missing"), 0).when(F.col("missing") > 0, MOST * F.col("n") - F.col("copies")).otherwise(F.col("copies"))
        table = table.withColumn("room", room).withColumn("used", F.sum(F.col("room") * F.col("size")).over(down) - F.col("room") * F.col("size"))
        change = F.greatest(F.lit(0), F.least(F.col("room"), F.floor((F.abs("missing") - F.col("used")) / F.col("size"))))
        table = table.withColumn("copies", F.col("copies") + F.signum("missing").cast("long") * change)
    return table.select("key", "size", "n", "copies")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often to take each document so that sources meet their target shares of all words.

    Returns one row per row of `docs`: the id, `size` (words; null text: 0), `source_size`,
    `target` (words wanted from its source), `copies` (0 to 3) and `taken` (copies * size).
    A null source is a source of its own. Copies within a source and size go by a hash of the
    id, so reruns agree. A document without words is taken once.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("key")
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    sized = docs.select(F.col(id_col).alias("id"), key, size).checkpoint()
    classes = sized.groupBy("key", "size").agg(F.count("*").alias("n")).checkpoint()
    sources = classes.groupBy("key").agg(F.sum(F.col("size") * F.col("n")).alias("words"))
    sources = sources.withColumn("source", F.when(F.col("key") != "", F.substring("key", 2, 1 << 30)))
    targets = source_targets(sources).checkpoint()
    worded = classes.where("size > 0")
    copies = round_classes(worded, solve_tilts(worded, targets)).checkpoint()

    # Rank the documents of a source and size by a hash, in groups of bounded size.
    order = F.xxhash64("id")
    placed = sized.where("size > 0").join(copies, ["key", "size"], "left").withColumn("group", F.pmod(order, F.ceil(F.coalesce("n", F.lit(1)) / GROUP)))
    sums = placed.groupBy("key", "size", "group").agg(F.count("*").alias("members"))
    up = Window.partitionBy("key", "size").orderBy("group")
    sums = sums.withColumn("before", F.sum("members").over(up) - F.col("members")).drop("members")
    within = F.row_number().over(Window.partitionBy("key", "size", "group").orderBy(order, "id"))
    ranked = placed.join(sums, ["key", "size", "group"]).withColumn("rank", F.col("before") + within)
    share = F.floor(F.col("copies") / F.col("n")) + (F.col("rank") <= F.col("copies") % F.col("n")).cast("long")
    chosen = ranked.select("id", "key", "size", F.coalesce(share, F.lit(0)).cast("long").alias("copies"))
    wordless = sized.where("size = 0").select("id", "key", "size", F.lit(1).cast("long").alias("copies"))
    result = chosen.unionByName(wordless).join(targets, "key")
    return result.select(F.col("id").alias(id_col), "size", F.col("words").alias("source_size"), "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
