"""Mixing sources to target weights by capped water-filling, with DataFrame functions only.

Every source has a weight. All sources together should give as many words as they hold, each
in proportion to its weight, but no text is repeated more than ``max_epochs`` times. Sources
that would need more stop at that limit, and what they leave goes to the others by weight.
That fixed point is a common water level: a source gets ``weight * level`` or its limit. The
level follows from running sums over the sources in the order in which they fill up.

A source then takes each of its texts a whole number of times, and for the fraction that
remains one further time a seeded selection of texts whose words add up to it. The texts stand
in a seeded order and are taken until one is too long for what remains; the texts left over that
do fit are then gone through in the same way. The last words are filled by length, until no text
fits. So a selection is a few ranges of sizes, each with a last place, for every source, and each
row tells from them whether it is taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.sources.storage import stored


MAX_EPOCHS = 3
#: Selection happens by group of texts first, so that no task ranks a whole source. The leading
#: bits of a text's place, all but this many, are its group.
GROUP_SHIFT = 52
#: Share of its target by which a source may fall short before lengths decide instead of the order.
NARROW = 0.01
LAST = (1 << 63) - 1


def count_words(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to ``sources``, which has one row per source with ``size`` and ``weight``.

    The targets add up to all sizes. Sizes may be 0; weights must be positive.
    """
    earlier = Window.orderBy("_full_at", "source").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.orderBy("_full_at", "source").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    limit = F.col("size") * F.lit(max_epochs)
    return (
        sources.withColumn("_full_at", limit / F.col("weight"))
        .withColumn("_level", (F.sum("size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0))) / F.sum("weight").over(later))
        # The water level is that of the first source that it does not fill.
        .withColumn("_level", F.min(F.when(F.col("_full_at") >= F.col("_level"), F.struct("_full_at", "source", "_level"))).over(everything)["_level"])
        .withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.col("_level")))
        .drop("_full_at", "_level")
    )


def cycle_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Add ``weight`` to sources: the given weights in turn, by name (null last)."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1))


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = MAX_EPOCHS, seed: int = 11,
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: the id, ``size`` in words, ``source_size``, ``target`` of the
    source, ``copies`` and ``taken`` (words taken, repeats counted). Rows without a source
    form one of their own; texts without words are taken as often as the others of their
    source. The words taken from a source fall short of its target by less than the shortest
    text that could still be added. Equal seeds give equal mixes. Other columns are ignored,
    whatever their names.
    """
    rows = stored(_places(docs, F.col(id_col), id_col, text_col, source_col, seed))
    return _count_copies(rows, _select_texts(rows, weights, max_epochs)).select(
        F.col("row").alias(id_col), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).cast("long").alias("taken")
    )


def repeat_rows(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = MAX_EPOCHS, seed: int = 11,
) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``mix_sources`` takes it, all columns kept.

    Each row is counted on its own, also if its id is null or repeated. ``docs`` is read twice;
    if its partitions differ between the two, only the number of equal rows can be off.
    """
    rows = _places(docs, F.struct(*(docs[f"`{c}`"] for c in docs.columns)), id_col, text_col, source_col, seed)
    copies = _count_copies(rows, _select_texts(stored(rows.drop("row")), weights, max_epochs)).filter("copies > 0")
    return copies.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def _places(docs: DataFrame, row: Column, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    """``row`` with its source, size and ``place`` in the seeded order; equal rows follow each other."""
    draw = F.xxhash64(F.col(id_col), F.col(text_col), F.lit(seed))
    return docs.select(
        row.alias("row"), F.col(source_col).alias("source"), count_words(F.col(text_col)).alias("size"),
        F.struct(draw.alias("draw"), F.monotonically_increasing_id().alias("nth")).alias("place"),
    )


def _is_selected() -> Column:
    """Whether a text is part of its source's selection. Texts without words follow the first pass."""
    passes = F.when(F.col("size") > 0, F.col("passes")).otherwise(F.slice("passes", 1, 1))
    return F.exists(passes, lambda p: (F.greatest("size", F.lit(1)) >= p["shortest"]) & (F.col("size") <= p["longest"]) & (F.col("place") <= p["last"]))


def _with_source(rows: DataFrame, plan: DataFrame) -> DataFrame:
    plan = plan.withColumnRenamed("source", "_source")
    return rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")  # one row per source


def _count_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    return _with_source(rows, plan).withColumn("copies", F.col("whole") + _is_selected().cast("int"))


def _select_texts(rows: DataFrame, weights: tuple[int, ...], max_epochs: int) -> DataFrame:
    """One row per source: sizes, target, ``whole`` copies of all its texts and the ``passes`` that select more."""
    totals = cycle_weights(rows.groupBy("source").agg(F.sum("size").alias("size")), weights)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    plan = stored(
        fill_targets(totals, max_epochs)
        .select("source", F.col("size").alias("source_size"), "target")
        .withColumn("whole", F.floor(ratio).cast("int"))
        # Words are whole numbers; the small addition makes up for rounding in the target.
        .withColumn("gap", F.when(F.col("source_size") > 0, F.floor(F.col("target") - F.col("whole") * F.col("source_size") + 1e-6)).otherwise(0))
        .withColumn("passes", F.array().cast("array<struct<shortest: bigint, longest: bigint, last: struct<draw: bigint, nth: bigint>>>"))
        .withColumn("grew", F.col("gap") > 0)
    )
    while not (wide := plan.filter(F.col("grew") & (F.col("gap") > F.col("target") * NARROW))).isEmpty():
        plan = _add_passes(rows, plan, wide.select("source", F.lit(1).cast("long").alias("shortest"), F.col("gap").alias("longest"), F.col("gap").alias("room")))
    return _add_passes(rows, plan, _best_sizes(rows, plan)).drop("gap", "grew")


def _left_over(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Texts that are not selected yet and fit into what their source lacks."""
    return _with_source(rows, plan.filter("gap > 0")).filter((F.col("size") > 0) & (F.col("size") <= F.col("gap")) & ~_is_selected())


def _best_sizes(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Fill each gap from the longest size down with as many texts as fit, after which none does."""
    sizes = _left_over(rows, plan).groupBy("source", "size").agg(F.count("*").alias("n"), F.first("gap").alias("gap"))
    sizes = sizes.groupBy("source").agg(F.first("gap").alias("gap"), F.sort_array(F.collect_list(F.struct("size", "n")), asc=False).alias("sizes"))

    def take(state: Column, of: Column) -> Column:
        room = F.least(of["n"], F.floor(state["gap"] / of["size"])) * of["size"]
        more = F.array(F.struct(of["size"].alias("size"), room.alias("room")))
        return F.struct((state["gap"] - room).alias("gap"), F.when(room > 0, F.concat(state["picks"], more)).otherwise(state["picks"]).alias("picks"))

    start = F.struct(F.col("gap"), F.array().cast("array<struct<size: bigint, room: bigint>>").alias("picks"))
    picks = sizes.select("source", F.explode(F.aggregate("sizes", start, take)["picks"]).alias("pick"))
    return picks.select("source", F.col("pick.size").alias("shortest"), F.col("pick.size").alias("longest"), "pick.room")


def _add_passes(rows: DataFrame, plan: DataFrame, wanted: DataFrame) -> DataFrame:
    """Go once through the texts left over, for each row of ``wanted`` through those of its sizes.

    They are taken in order until one is longer than what is left of ``room``.
    """
    wanted = stored(wanted.withColumnRenamed("source", "_source"))
    same = F.col("source").eqNullSafe(F.col("_source"))
    left = _left_over(rows, plan).select("source", "size", "place", F.shiftright("place.draw", GROUP_SHIFT).alias("group"))
    left = left.join(F.broadcast(wanted), same & F.col("size").between(F.col("shortest"), F.col("longest"))).drop("_source")
    keys = ["source", "shortest", "longest", "room"]
    so_far = Window.partitionBy("source", "shortest").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    groups = left.groupBy(*keys, "group").agg(F.sum("size").alias("words")).withColumn("sum", F.sum("words").over(so_far.orderBy("group")))
    # Whole groups are taken; only in the one where the room runs out do single texts count.
    ends = groups.groupBy(*keys).agg(
        F.min(F.when(F.col("sum") > F.col("room"), F.col("group"))).alias("end"),
        F.coalesce(F.max(F.when(F.col("sum") <= F.col("room"), F.col("sum"))), F.lit(0)).alias("before"),
    )
    cut = ends.select(F.col("source").alias("_source"), F.col("shortest").alias("_shortest"), "end", "before")
    inside = left.join(F.broadcast(cut), same & (F.col("shortest") == F.col("_shortest")) & (F.col("group") == F.col("end")))
    singles = inside.withColumn("sum", F.col("before") + F.sum("size").over(so_far.orderBy("place"))).filter(F.col("sum") <= F.col("room"))

    def up_to(draw: Column, nth: int) -> Column:
        return F.struct(draw.cast("long").alias("draw"), F.lit(nth).cast("long").alias("nth"))

    last = F.when(F.col("end").isNull(), up_to(F.lit(LAST), LAST)).otherwise(up_to(F.shiftleft("end", GROUP_SHIFT), -1))
    both = ends.select(*keys, last.alias("last"), F.col("before").alias("sum")).union(singles.select(*keys, F.col("place").alias("last"), "sum"))
    found = (
        both.groupBy(*keys).agg(F.max("last").alias("last"), F.max("sum").alias("words"))
        .groupBy(F.col("source").alias("_source")).agg(F.collect_list(F.struct("shortest", "longest", "last")).alias("more"), F.sum("words").alias("words"))
    )
    words = F.coalesce("words", F.lit(0))
    return stored(
        plan.join(F.broadcast(found), same, "left").select(
            "source", "source_size", "target", "whole", (F.col("gap") - words).alias("gap"),
            F.when(F.col("more").isNull(), F.col("passes")).otherwise(F.concat("passes", "more")).alias("passes"), (words > 0).alias("grew"),
        )
    )
