"""Mix sources to target weights by capped water-filling.

Every source gets a share of the whole mix by its weight, but no more than a number of
epochs over its own text.  What capped sources leave goes to the others by weight, until no
share is above its cap.  A share becomes whole repetitions of the source, and for the
rest a seeded choice of its documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlanes.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a source are dealt over so many slots by their hash; only one slot per source is ever sorted.
SLOTS = 4096


def fill(sources: DataFrame, epochs: float, total: float | None = None) -> DataFrame:
    """``sources(source_size, weight, ...)`` plus ``target``, the targets adding up to ``total``.

    ``total`` is the sum of all sizes unless given.  Targets are in proportion to the weights,
    except where that would exceed ``epochs`` times the size; there they stop.  If all stop, they
    add up to less.  A source without a positive weight gets nothing.
    """
    weight = F.when(F.col("weight") > 0, F.col("weight")).otherwise(0.0).cast("double")
    cap = F.col("source_size") * F.lit(float(epochs))
    if total is None:
        total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, stopped = 0.0, None
    while True:
        # The level only rises, so a source that has stopped stays stopped, and each round stops more of them.
        full = weight * F.lit(level) >= cap if stopped is not None else F.lit(False)
        seen = sources.agg(
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)).alias("used"),
            F.coalesce(F.sum(F.when(~full, weight)), F.lit(0.0)).alias("open"),
            F.count_if(full).alias("stopped"),
        ).first()
        if seen["stopped"] == stopped or seen["open"] == 0:
            break
        level, stopped = max(level, (total - seen["used"]) / seen["open"]), seen["stopped"]
    return sources.withColumn("target", F.least(weight * F.lit(level), cap))


def plan(
    docs: DataFrame, weights: DataFrame, epochs: float = 3.0, seed: int = 0,
    id_col: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """``docs`` plus what the mix takes of each: ``size`` (its words), ``source_size``, ``target``,
    ``copies`` (whole repetitions) and ``part`` (words from its start besides).

    ``weights`` has ``source`` and ``weight``; sources without a weight are left out of the mix
    but keep their rows.  Documents are chosen in the order of a seeded hash until the target is met;
    the last one is taken in part.  Reruns choose the same.  Null texts have no words, and a
    null source is a source.  Repeated rows are counted one by one.  A column of ``docs`` that is named like one of the
    added ones is replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies", "part")
    place = F.xxhash64(F.lit(seed), F.col(id_col), F.xxhash64(text))
    sized = docs.withColumn("size", F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")).withColumn(
        "_place", place
    )
    small = stored(sized.select(F.col(source).alias("_source"), "size", "_place"), "sizes")
    sources = small.groupBy("_source").agg(F.sum("size").alias("source_size"))
    known = weights.select(F.col("source").alias("_name"), "weight")
    sources = stored(
        sources.join(known, F.col("_source").eqNullSafe(F.col("_name")), "left").drop("_name"), "sources"
    )
    # Whole words first: a target just below a multiple of the size is that multiple.
    filled = fill(sources, epochs).withColumn("_words", F.round("target").cast("long"))
    filled = filled.withColumn("whole", F.when(F.col("source_size") > 0, F.expr("_words div source_size")).otherwise(0))
    filled = stored(filled.withColumn("rest", F.col("_words") - F.col("whole") * F.col("source_size")).drop("_words"), "targets")

    # Find the document of each source at which the rest is used up: first its slot, then its place there.
    slot = F.pmod("_place", F.lit(SLOTS))
    per_slot = small.groupBy("_source", slot.alias("_slot")).agg(F.sum("size").alias("words"))
    before = Window.partitionBy("_source").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    per_slot = per_slot.withColumn("earlier", F.coalesce(F.sum("words").over(before), F.lit(0)))
    edge = per_slot.join(filled.withColumnRenamed("_source", "_name"), F.col("_source").eqNullSafe(F.col("_name"))).where(
        (F.col("earlier") <= F.col("rest")) & (F.col("rest") < F.col("earlier") + F.col("words"))
    ).select("_name", F.col("_slot").alias("edge_slot"), "earlier", "rest")
    inside = small.join(edge, F.col("_source").eqNullSafe(F.col("_name")) & (slot == F.col("edge_slot")))
    upto = Window.partitionBy("_name").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    inside = inside.withColumn("left", F.col("rest") - F.col("earlier") - F.coalesce(F.sum("size").over(upto), F.lit(0)))
    same = Window.partitionBy("_name", "_place")
    inside = inside.withColumns({"number": F.row_number().over(same.orderBy(F.desc("left"))), "rows": F.count(F.lit(1)).over(same)})
    last = (
        inside.where((F.col("left") >= 0) & (F.col("left") < F.col("size")))
        .groupBy("_name", "edge_slot")
        .agg(F.max(F.struct("_place", "left", "number", "rows")).alias("edge"))
        .select(
            F.col("_name").alias("_edge_name"), "edge_slot", F.col("edge._place").alias("edge_place"), F.col("edge.left").alias("edge_part"),
            F.col("edge.number").alias("edge_number"), F.col("edge.rows").alias("edge_rows"),
        )
    )
    rules = filled.join(last, F.col("_source").eqNullSafe(F.col("_edge_name")), "left").select(
        F.col("_source").alias("_rule"), "source_size", "target", "whole", "edge_slot", "edge_place", "edge_part", "edge_number", "edge_rows"
    )
    rules = stored(rules, "mix-rules")

    chosen = sized.join(rules, F.col(source).eqNullSafe(F.col("_rule"))).withColumn("_number", F.lit(1))
    earlier = (slot < F.col("edge_slot")) | ((slot == F.col("edge_slot")) & (F.col("_place") < F.col("edge_place")))
    here = F.coalesce(F.col("_place") == F.col("edge_place"), F.lit(False))
    if not rules.where("edge_rows > 1").isEmpty():  # repeated rows at an edge are told apart by number
        repeats = F.row_number().over(Window.partitionBy("_rule").orderBy("size"))
        chosen = chosen.where(~here).unionByName(chosen.where(here).withColumn("_number", repeats))
    earlier |= here & (F.col("_number") < F.col("edge_number"))
    here &= F.col("_number") == F.col("edge_number")
    return (
        chosen.withColumn("copies", (F.col("whole") + F.when(earlier, 1).otherwise(0)).cast("int"))
        .withColumn("part", F.when(here, F.col("edge_part")).otherwise(0).cast("long"))
        .drop("_place", "_rule", "_number", "whole", "edge_slot", "edge_place", "edge_part", "edge_number", "edge_rows")
    )


def mixed(
    docs: DataFrame, weights: DataFrame, epochs: float = 3.0, seed: int = 0,
    id_col: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the plan says.

    A document taken in part ends after its last chosen word; ``n_chars``, if there is such a
    column, is then counted anew.
    """
    # Renamed, so that no column can clash with those of the plan.
    inner = docs.select(*[F.col(c).alias(f"_doc_{c}") for c in docs.columns])
    planned = plan(inner, weights, epochs, seed, f"_doc_{id_col}", f"_doc_{text}", f"_doc_{source}")
    content, columns = f"_doc_{text}", [F.col(f"_doc_{c}").alias(c) for c in docs.columns]
    whole = planned.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies")))
    start = F.array_join(F.slice(F.regexp_extract_all(content, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)), 1, F.col("part").cast("int")), "")
    part = planned.where("part > 0").withColumn(content, start)
    if "n_chars" in docs.columns:
        part = part.withColumn("_doc_n_chars", F.length(content).cast(docs.schema["n_chars"].dataType))
    return whole.select(*columns).unionByName(part.select(*columns))
