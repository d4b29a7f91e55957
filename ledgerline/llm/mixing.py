"""Mix sources to target weights: fractional copies rounded by the pivotal method.

A source's target size, divided by its own size, is the number of copies that each of
its documents should have.  The whole part is taken; the fractions left are rounded
to 0 or 1 by duels: two documents pool their fractions, and chance decides which one
gives its mass to the other until one of them is whole.  Mass is counted in words, so a
duel leaves the words taken from a source as they are.  Duels run inside blocks of
documents of one source, then between the blocks' leftovers, and so on up a tree; only
the last document of a source is rounded without a partner.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import saved

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: Size of the mix as a share of all sizes, and the most copies of a source.
MIX_SHARE, MOST_COPIES = 1.5, 2
#: Documents in a block of duels, on average.
BLOCK = 64
#: Sources broadcast at most; beyond that the join is shuffled.
BROADCAST_SOURCES = 100_000
SEED = 17


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE,
                   most: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` with ``target``: shares by weight, none above ``most`` times the source.

    What a source can't take is shared again by weight among the others.  Ordered by
    their limit for each unit of weight, the sources at their limit come first, so
    running sums over the list of sources give the final shares.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limits = sources.withColumn("weight", weight.cast("double")).withColumn("limit", F.col("source_size") * float(most))
    ratio = F.col("limit") / F.col("weight")
    order = Window.orderBy(ratio, F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    level = ((F.sum("source_size").over(everyone) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    limits = limits.withColumns({"level": level, "ratio": ratio})
    common = F.min(F.when(F.col("level") < F.col("ratio"), F.struct("ratio", "level"))).over(everyone)["level"]
    target = F.coalesce(F.least("limit", common * F.col("weight")), F.col("limit"))
    return limits.select("source", "source_size", target.alias("target"))


def _duels(entries: Column) -> Column:
    """Pass through documents ``(size, unit, part, luck)``; all but the last are left with 0 or 1.

    Of two documents one gives words to the other until either is whole.  Chance picks the
    direction so that neither expects to gain: each document keeps its fraction as its chance
    to be taken, whatever its size, and the sum of words stays.
    """
    def meet(state: Column, other: Column) -> Column:
        held = state["held"]
        own, free = held["size"] * (1 - held["part"]), other["size"] * other["part"]
        own_down, free_down = held["size"] * held["part"], other["size"] * (1 - other["part"])
        rise, fall = F.least(own, free), F.least(own_down, free_down)
        up = other["luck"] * (rise + fall) < fall
        moved, goal = F.when(up, rise).otherwise(-fall), F.when(up, 1.0).otherwise(0.0)
        held_ends = F.struct(other.withField("part", other["part"] - moved / other["size"]).alias("held"),
                             F.concat(state["done"], F.array(held.withField("part", goal))).alias("done"))
        other_ends = F.struct(held.withField("part", held["part"] + moved / held["size"]).alias("held"),
                              F.concat(state["done"], F.array(other.withField("part", 1 - goal))).alias("done"))
        return F.when(F.when(up, own <= free).otherwise(own_down <= free_down), held_ends).otherwise(other_ends)

    ordered = F.reverse(F.array_sort(entries))
    first = F.struct(ordered[0].alias("held"), F.slice(ordered, 1, 0).alias("done"))
    return F.aggregate(F.slice(ordered, 2, F.greatest(F.size(ordered) - 1, F.lit(0))), first, meet,
                       lambda s: F.concat(s["done"], F.array(s["held"].withField("last", F.lit(True)))))


def _rounded(units: DataFrame, seed: int) -> DataFrame:
    """``unit`` and ``extra`` (0 or 1) for units ``(source, size, unit, part)``.

    Each turn leaves one undecided document in each block; the blocks of the next turn
    gather those of ``BLOCK`` blocks, until a source has a single block.
    """
    def luck(turn: int, unit: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(turn), unit), F.lit(1 << 52)) / float(1 << 52)

    left = units.select("source", F.struct(F.col("size").cast("double").alias("size"), "unit", "part",
                                           luck(0, "unit").alias("luck"), F.lit(False).alias("last")).alias("entry"))
    blocks, done, turn = math.ceil(max(units.count(), 1) / BLOCK), None, 0
    while True:
        fought = saved(left.groupBy("source", F.pmod(F.xxhash64("entry.unit"), F.lit(blocks)).alias("block"))
                       .agg(F.collect_list("entry").alias("entries"))
                       .select("source", F.explode(_duels(F.col("entries"))).alias("entry")))
        ended = fought.where("not entry.last").select("entry.unit", F.col("entry.part").cast("int").alias("extra"))
        done, turn = ended if done is None else done.union(ended), turn + 1
        left = fought.where("entry.last").withColumn("entry", F.col("entry").withField("last", F.lit(False))
                                                     .withField("luck", luck(turn, "entry.unit")))
        if blocks == 1:
            # One document of each source is left; it goes where it is nearer.
            return done.union(left.select("entry.unit", F.round("entry.part").cast("int").alias("extra")))
        blocks = math.ceil(blocks / BLOCK)


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE,
             most: int = MOST_COPIES, seed: int = SEED) -> DataFrame:
    """How often each document enters the mix.

    The size of a document is its number of words (runs of bytes other than white
    space; null: 0).  Returns ``doc_id``, ``source``, ``print`` (a hash of the text),
    ``size``, ``source_size``, ``target``, ``rows`` and ``copies``: equal rows are one
    entry, and ``copies`` is what all its rows take together, at most ``most`` for each.
    A null source is a source of its own, the last.  Reruns give the same plan.
    """
    size = F.coalesce(F.regexp_count("text", F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")
    units = saved(docs.select("doc_id", "source", F.xxhash64("text").alias("print"), size.alias("size"))
                  .groupBy("doc_id", "source", "print", "size").agg(F.count("*").alias("rows"))
                  .withColumn("unit", F.xxhash64("doc_id", F.coalesce("source", F.lit("\x00")), "print", "size")))
    sources = saved(source_targets(units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size")),
                                   weights, share, most))
    few = F.broadcast(sources) if sources.count() <= BROADCAST_SOURCES else sources
    copies = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    units = (units.join(few.withColumnRenamed("source", "own"), F.col("source").eqNullSafe(F.col("own"))).drop("own")
             .withColumn("mass", copies * F.col("rows")).withColumn("whole", F.floor("mass")))
    units = saved(units.withColumn("part", F.col("mass") - F.col("whole")))
    extra = _rounded(units.where("part > 0 and size > 0").select("source", "size", "unit", "part"), seed)
    return units.join(extra, "unit", "left").select(
        "doc_id", "source", "print", "size", "source_size", "target", "rows",
        (F.col("whole") + F.coalesce("extra", F.lit(0))).alias("copies"))


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` as they enter the mix: rows left out are gone, rows taken twice occur twice.

    Columns of any name are kept as they are.  Null and empty texts have no words and are left
    out unless their source is taken whole; equal rows take their copies together.
    """
    keys = {"doc_id": "plan_id", "source": "plan_source", "print": "plan_print"}
    plan = saved(plan_mix(docs, **settings).select(*(F.col(k).alias(v) for k, v in keys.items()), "rows", "copies"))
    # The documents travel as one value, so that no name among their columns can clash.
    whole = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "source", F.xxhash64("text").alias("print"))
    match = [F.col(k).eqNullSafe(F.col(v)) for k, v in keys.items()]
    taken = whole.join(plan.where("rows = 1"), match).select("document", "copies")
    repeated = plan.where("rows > 1")
    if not repeated.isEmpty():
        # Equal rows take their copies together: one of them stands for all.
        one = whole.join(repeated, match).dropDuplicates(["doc_id", "source", "print"])
        taken = taken.union(one.select("document", "copies"))
    return taken.where("copies > 0").select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def mix_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every row of ``documents``."""
    plan = plan_mix(spark.read.parquet(f"{folder}/documents.parquet"))
    each, more = F.floor(F.col("copies") / F.col("rows")), F.col("copies") % F.col("rows")
    return plan.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows")))).select(
        "doc_id", "size", "source_size", "target",
        ((each + (F.col("row") <= more).cast("long")) * F.col("size")).cast("long").alias("taken"), "source")
