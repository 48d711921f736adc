"""Mixing sources to target weights along a curriculum, in DataFrame operations.

Each source has a weight that runs linearly over training from a first to a
last value.  The area under it is the source's share of all words taken, and
inverting the running area tells when in training the next word of a source is
due, so that a document's place in its source gives its training position.

A document's place comes from a hash.  Words are summed by source and hash bin,
running sums over the bins place each bin, and the hash places the document
within its bin.  No source has to pass through one task, and the texts are not
shuffled until they are written in training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.rows import broadcast_if_small
from ledgerline.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
BINS = 1024
MAX_REPEATS = 3


def word_count(text: str = "text") -> Column:
    """Number of runs without ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_schedule(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """(source, first, last): the weights dealt in turn to the sources by code
    point, null last.  Neighbours lean towards the start and towards the end of
    training by turns; the mean over training is the weight."""
    rank = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod("rank", F.lit(len(weights))) + 1).cast("int"))
    lean = F.when(F.col("rank") % 2 == 0, 1.5).otherwise(0.5)
    return (sources.select("source").distinct().withColumn("rank", rank)
            .select("source", (weight * lean).alias("first"), (weight * (2 - lean)).alias("last")))


def source_targets(sizes: DataFrame, schedule: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target, first, last) for ``sizes`` (source,
    source_size): all words shared by the schedule's area, none above
    ``max_repeats`` times its source, the excess shared on by weight.

    Sources fill up in order of size over weight, so the sources that stop
    early are those before the first that its share leaves room in.  A source
    that the schedule doesn't name gets nothing.
    """
    s = schedule.select(F.col("source").alias("_s"), F.col("first").cast("double"), F.col("last").cast("double"))
    rows = (sizes.join(s, sizes.source.eqNullSafe(s._s), "left").fillna(0.0, ["first", "last"])
            .withColumn("weight", (F.col("first") + F.col("last")) / 2)
            .withColumn("most", F.lit(float(max_repeats)) * F.col("source_size")))
    order = Window.orderBy(F.when(F.col("weight") > 0, F.col("most") / F.col("weight")), F.col("source").isNull(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    some = F.col("weight") > 0
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(F.when(some, F.col("most"))).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = F.when(some & (left > 0), left / open_weight).otherwise(0.0)
    rows = rows.withColumn("level", level).withColumn("open", some & (F.col("level") * F.col("weight") <= F.col("most")))
    level = F.min(F.when(F.col("open"), F.struct(F.col("most") / F.col("weight"), "level"))).over(everything)["level"]
    share = F.when(some, F.least(F.coalesce(level * F.col("weight"), F.col("most")), F.col("most"))).otherwise(0.0)
    return rows.withColumn("target", share).select("source", "source_size", "target", "first", "last")


def training_time(done: Column, first: Column, last: Column) -> Column:
    """When in training (0 to 1) a source has met the part ``done`` of its
    demand: the inverse of the area under its weight."""
    slope = last - first
    root = F.sqrt(F.greatest(first * first + slope * done * (first + last), F.lit(0.0)))
    return F.when(F.abs(slope) < 1e-12, done).otherwise((root - first) / slope)


def mix_sources(docs: DataFrame, schedule: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``docs`` with size, source_size, target, taken and positions.

    taken is how many words the mix takes from the document, whole copies of
    it; positions holds one training position from 0 to 1 for each copy.  A
    source is read round after round in the order of a hash, and the documents
    that begin before its target is met are taken once more in the last round.
    ``docs`` needs doc_id, text and source; null is a source of its own, null
    texts have no words, and a document without words takes nothing and has a
    position only while its source is read.  The same input gives the same mix.
    """
    own = ["size", "source_size", "target", "taken", "positions"]
    names = [c for c in docs.columns if c not in own]
    hashed = F.xxhash64("doc_id", "text")
    sized = (docs.select(names).withColumn("size", word_count())
             .withColumn("_bin", F.shiftrightunsigned(hashed, 54).cast("int"))
             .withColumn("_part", F.shiftrightunsigned(hashed.bitwiseAND((1 << 54) - 1), 1) / float(1 << 53)))
    bins = materialize(sized.groupBy("source", "_bin").agg(F.sum("size").alias("_bin_size")))
    targets = source_targets(bins.groupBy("source").agg(F.sum("_bin_size").alias("source_size")), schedule, max_repeats)
    before = Window.partitionBy("_of").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    targets = targets.withColumnRenamed("source", "_of")
    placed = materialize(
        bins.join(targets, bins.source.eqNullSafe(targets._of)).drop("source")
        .withColumn("_start", F.coalesce(F.sum("_bin_size").over(before), F.lit(0))))
    placed = broadcast_if_small(placed.withColumnRenamed("_bin", "_at"))
    rounds = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    place = F.col("_start") + F.col("_part") * F.greatest(F.col("_bin_size") - F.col("size"), F.lit(0)) + F.col("size") / 2
    copies = (F.floor("_rounds") + (F.col("_place") < (F.col("_rounds") - F.floor("_rounds")) * F.col("source_size")).cast("int")).cast("int")
    done = lambda k: F.least((k * F.col("source_size") + F.col("_place")) / F.col("target"), F.lit(1.0))
    positions = F.when(F.col("_copies") > 0, F.transform(
        F.sequence(F.lit(0), F.col("_copies") - 1), lambda k: training_time(done(k), F.col("first"), F.col("last")))
    ).otherwise(F.array().cast("array<double>"))
    return (sized.join(placed, sized.source.eqNullSafe(placed._of) & (sized._bin == placed._at))
            .withColumn("_rounds", rounds).withColumn("_place", place).withColumn("_copies", copies)
            .withColumn("taken", F.col("_copies") * F.col("size")).withColumn("positions", positions)
            .select(*names, *own))


def in_training_order(mixed: DataFrame) -> DataFrame:
    """One row for each copy that ``mix_sources`` takes, range-sorted by its
    training position: every partition is one stretch of training."""
    return (mixed.withColumn("position", F.explode("positions")).drop("positions")
            .repartitionByRange("position").sortWithinPartitions("position"))
