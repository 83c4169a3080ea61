"""What each quality filter removes, in every order in which the filters could run.

A filter's effect depends on those before it: what they removed, it can't remove
again. All orders are worked out from one pass over the texts, since documents that
fail the same filters share one cell of counts.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exomelake.session import work_dir
from exomelake.sources.tables import read_table

#: Short, repetitive, much in capitals, holding symbols, and a copy of an earlier text.
FILTERS = "ABCDE"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#$%&*|"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column) -> Column:
    """The filters A to D that a text fails, as bits from the lowest."""
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    # Words are split once: the lambda's variable holds them.
    by_words = F.transform(
        F.array(words),
        lambda w: F.when(F.size(w) < 100, 1).otherwise(0) + F.when(100 * F.size(F.array_distinct(w)) < 80 * F.size(w), 2).otherwise(0),
    )[0]
    by_letters = F.when(100 * capitals.cast("long") > 10 * F.length(text), 4).otherwise(0) + F.when(reduce(or_, map(text.contains, SYMBOLS)), 8).otherwise(0)
    return by_words + by_letters


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, rows, good, toxic): documents counted by language and by the filters that they fail.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``. A null text counts as empty, a null language as
    the empty part. Filter E fails texts that a smaller id has too, in any part;
    rows without an id come after all others, and rows that share the smallest id
    all pass. Several labels of one id count as one that holds the highest values.
    """
    work_dir(docs.sparkSession, "filter_audit")
    text = F.coalesce("text", F.lit(""))
    read = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), text_failures(text).alias("failed"))
    # Kept, so that texts are read once; repeated rows become one.
    rows = read.groupBy(*read.columns).agg(F.count("*").alias("rows")).checkpoint()
    first = rows.groupBy(F.col("digest").alias("of")).agg(F.min("doc_id").alias("first"))
    marks = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        *[F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(m) for c, m in (("quality", "good"), ("toxic", "toxic"))]
    )
    joined = rows.join(first, (F.col("digest") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("first")), "left")
    joined = joined.join(marks, F.col("doc_id") == F.col("labelled"), "left")
    failed = F.col("failed") + F.when(F.col("of").isNull(), 16).otherwise(0)
    marked = [F.sum(F.when(F.col(m) == 1, F.col("rows")).otherwise(0)).alias(m) for m in ("good", "toxic")]
    return joined.groupBy("part", failed.alias("failed")).agg(F.sum("rows").alias("rows"), *marked)


def order_effects(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """(part, filter_order, step, counts, shapley) for all orders of the filters.

    Each cell is folded along every order: the first filter that its documents
    fail removes them, later ones find them gone. That gives one struct of counts
    for each order and step, and a part's cells, at most two to the number of filters,
    are summed element by element.
    """
    orders = ["".join(o) for o in permutations(filters)]
    places = F.array(*[F.array(*[F.lit(filters.index(f)) for f in order]) for order in orders])
    none = F.lit(0).cast("long")
    step_type = f"array<struct<{','.join(f'{c}:bigint' for c in COUNTS)}>>"

    def fold(order: Column) -> Column:
        def step(state: Column, place: Column) -> Column:
            bit = F.call_function("shiftleft", F.lit(1), place)
            fails, there = F.col("failed").bitwiseAND(bit) != 0, state["there"]
            when = lambda condition, count: F.when(condition, F.col(count)).otherwise(none)
            counts = F.struct(
                when(there & ~fails, "rows").alias("kept"),
                when(there & fails, "rows").alias("removed"),
                when(~there & fails, "rows").alias("redundant"),
                when(F.col("failed") == bit, "rows").alias("unique_fails"),
                when(there & fails, "good").alias("good_lost"),
                when(there & fails, "toxic").alias("toxic_lost"),
            )
            return F.struct((there & ~fails).alias("there"), F.concat(state["steps"], F.array(counts)).alias("steps"))

        start = F.struct(F.lit(True).alias("there"), F.array().cast(step_type).alias("steps"))
        return F.aggregate(order, start, step, lambda state: state["steps"])

    def add(one: Column, two: Column) -> Column:
        return F.zip_with(one, two, lambda a, b: F.struct(*[(a[c] + b[c]).alias(c) for c in COUNTS]))

    folded = cells.select("part", F.flatten(F.transform(places, fold)).alias("steps"))
    zeros = F.array_repeat(F.struct(*[none.alias(c) for c in COUNTS]), len(orders) * len(filters))
    summed = folded.groupBy("part").agg(F.collect_list("steps").alias("cells")).select("part", F.aggregate("cells", zeros, add).alias("steps"))
    rows = summed.select("part", F.posexplode("steps").alias("at", "counts"))
    order = F.element_at(F.array(*map(F.lit, orders)), (F.floor(F.col("at") / len(filters)) + 1).cast("int"))
    rows = rows.select("part", order.alias("filter_order"), (F.col("at") % len(filters) + 1).alias("step"), "counts.*")
    own = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return rows.withColumn("shapley", F.sum("removed").over(own))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The five filters' effects on ``documents``, by language and order."""
    return order_effects(failure_cells(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")))
