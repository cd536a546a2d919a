"""Mixing sources to target weights by Pareto order sampling.

Each source gets a share of all words by its weight, at most ``MOST`` times its
own size. A document is expected in the mix as often as its source's target is
larger than its size. The whole part of that number is certain. For the rest
each document draws random odds, which are divided by its inclusion odds, and
the lowest enter the mix until the source's target is reached. Inclusion odds
differ within a source: by default they grow with a document's length, so that
full texts are likelier than scraps. The last words are filled with documents
that fit into what is left.

The cut is found by counting words in ranges of ranks, then in finer ranges
inside the one that holds the cut. No source is ever sorted or gathered, and
everything runs on DataFrame operations. Draws come from a hash of the row, so
the same documents always give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.config import stored
from rollcall.llm.batches import set_aside
from rollcall.operators.join import join_dimension

WEIGHTS = (5.0, 2.0, 1.0)
MOST = 3.0
DIGIT = 12  # bits of a rank that one count tells apart
LEVELS = 4


def word_count(text: Column) -> Column:
    """Words (runs of other than ASCII white space) of a text; 0 for NULL."""
    marks = F.regexp_replace(text, r"[^\x20\x09-\x0D]++", "w")
    return F.coalesce(F.length(F.translate(marks, " \t\n\v\f\r", "")), F.lit(0)).cast("long")


def fullness(size: Column) -> Column:
    """Inclusion odds of a text by its words: 1 for an empty one, and 1 more for each doubling."""
    return 1 + F.log2(1 + size)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST) -> DataFrame:
    """``key``, ``source_size`` and ``target`` of every source in ``key, source, size``.

    Sources in code point order, NULL last, take the weights in turn. What a
    source cannot take is shared among the others by weight. The windows run
    over one row for each source.
    """
    sources = sizes.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
    # Filling all sources alike, those with the least room for their weight are full first.
    room = F.col("source_size") * F.lit(most)
    order = Window.orderBy(room / F.col("weight"), "key")
    everything = Window.partitionBy()
    upto = order.rowsBetween(Window.unboundedPreceding, -1)
    levels = weighted.withColumn("level", (
        F.sum("source_size").over(everything) - F.coalesce(F.sum(room).over(upto), F.lit(0.0)))
        / F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    # The level rises while sources fill up and sinks once it counts one full that isn't.
    level = F.max("level").over(everything)
    return levels.select("key", "source_size", F.least(room, level * F.col("weight")).alias("target"))


def _cuts(ranked: DataFrame) -> DataFrame:
    """For each source the lowest rank that no longer fits, and the words still free there.

    Sources whose documents all fit have no row.
    """
    cut = None
    for level in range(LEVELS):
        shift = DIGIT * (LEVELS - 1 - level)
        inside = ranked if cut is None else ranked.drop("left").withColumn("prefix", F.shiftright("rank", shift + DIGIT)).join(
            cut.withColumnRenamed("free", "left"), ["key", "prefix"]).drop("prefix")
        words = (inside.groupBy("key", F.shiftright("rank", shift).alias("prefix"))
                 .agg(F.sum("size").alias("words"), F.first("left").alias("left")))
        before = F.sum("words").over(Window.partitionBy("key").orderBy("prefix")) - F.col("words")
        cut = (words.withColumn("free", F.col("left") - before)
               .where((F.col("free") >= 0) & (F.col("free") < F.col("words"))).select("key", "prefix", "free"))
    return cut.select("key", F.col("prefix").alias("cut"), "free")


def copies_in_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST, doc_id: str = "doc_id",
                  text: str = "text", source: str = "source", preference: Column | None = None) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, how often each is in the mix.

    ``preference`` (above 0) multiplies a document's inclusion odds; if it isn't
    given, ``fullness`` of the text does. Texts that
    are NULL or hold no word have size 0, and the mix takes them like others.
    Rows alike in id, source and text are taken or left together. Column names
    that the result adds must not be in ``docs``.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    draw = F.pmod(F.xxhash64(doc_id, source, text), F.lit(1 << 52))
    drawn = lambda df: df.withColumns({
        "_key": key, "_draw": (draw + 0.5) / float(1 << 52), "size": word_count(F.col(text))}
    ).withColumn("_odds", fullness(F.col("size")) if preference is None else preference)
    sizes = stored(drawn(docs).select(F.col("_key").alias("key"), F.col(source).alias("source"), "size",
                                      F.col("_draw").alias("draw"), F.col("_odds").alias("odds")), "sizes")
    # One row for each source from here on.
    targets = stored(source_targets(sizes, weights, most)
                     .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0))
                     .withColumn("whole", F.floor(F.col("rate") + 1e-9).cast("long"))
                     .withColumn("left", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))), "targets")

    ranked = join_dimension(sizes.withColumnRenamed("key", "own"), targets, "own", "key").withColumnRenamed("own", "key")
    ranked = ranked.withColumn("rank", _rank(F.col("draw"), F.col("odds"), F.col("rate") - F.col("whole")))
    cuts = stored(_cuts(ranked), "cuts")
    # The document at the cut may be long. Of those from the cut on, one of each magnitude may fill the gap.
    over = join_dimension(ranked.withColumnRenamed("key", "own"), cuts, "own", "key", "inner").where("rank >= cut")
    offers = (over.where("size > 0 AND size < 2 * free").groupBy("own", F.floor(4 * F.log2("size")).alias("magnitude"))
              .agg(F.min(F.struct("rank", "size")).alias("offer"), F.first("free").alias("free")))
    fill = offers.groupBy("own").agg(_filling(F.collect_list(F.struct("offer.size", "offer.rank")), F.first("free")).alias("fill"))
    plan = stored(targets.join(cuts, "key", "left").join(fill.withColumnRenamed("own", "key"), "key", "left"), "plan")

    joined = join_dimension(drawn(docs), plan, "_key", "key")
    rank = _rank(F.col("_draw"), F.col("_odds"), F.col("rate") - F.col("whole"))
    extra = F.when(F.col("cut").isNull(), F.col("left") >= 0.5).otherwise(
        (rank < F.col("cut")) | F.coalesce(F.array_contains("fill", rank), F.lit(False)))
    return joined.select(*(joined[c] for c in docs.columns), "size", "source_size", "target",
                         (F.col("whole") + F.coalesce(extra, F.lit(False)).cast("long")).alias("copies"))


def _rank(draw: Column, preference: Column, share: Column) -> Column:
    """Pareto rank: random odds over inclusion odds, squeezed into ``LEVELS`` digits."""
    share = F.least(F.greatest(share, F.lit(1e-6)), F.lit(1 - 1e-6))
    odds = draw / (1 - draw) / (preference * share / (1 - share))
    return F.floor(odds / (1 + odds) * float(1 << DIGIT * LEVELS)).cast("long")


def _filling(offers: Column, free: Column) -> Column:
    """Ranks of the offers (at most four for each doubling of size) that fill the free words.

    From the longest on, each is taken that still fits. One more is taken if the
    words then come nearer to the target than without it.
    """
    def take(state: Column, offer: Column) -> Column:
        fits = offer["size"] <= state["free"]
        return F.struct(F.when(fits, state["free"] - offer["size"]).otherwise(state["free"]).alias("free"),
                        F.when(fits, F.array_append(state["taken"], offer["rank"])).otherwise(state["taken"]).alias("taken"))

    def finish(state: Column) -> Column:
        others = F.filter(offers, lambda o: (o["size"] < 2 * state["free"]) & ~F.array_contains(state["taken"], o["rank"]))
        return F.concat(state["taken"], F.transform(F.slice(F.array_sort(others), 1, 1), lambda o: o["rank"]))

    start = F.struct(free.cast("double").alias("free"), F.array().cast("array<long>").alias("taken"))
    return F.aggregate(F.reverse(F.array_sort(offers)), start, take, finish)


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``copies_in_mix`` says, with the same columns, whatever their names."""
    plain, names = set_aside(docs, doc_id, text, source)
    counted = copies_in_mix(plain, doc_id=doc_id, text=text, source=source, **options).where("copies > 0")
    return counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        *(F.col(now).alias(name) for name, now in names.items()))
