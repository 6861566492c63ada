"""Find credentials in texts, and tell live-looking ones from copied examples.

Patterns give candidates.  How many owners each value occurs with, over the whole corpus,
then separates the two: an example from a manual is copied widely, while a real credential
stays with its owner, however often that owner repeats it.  Where no owner is known,
repositories are counted instead.  Owners count as far as each of them can have a text of its own,
so a leaked file stays a leak however often it is copied, and no owner of a copied text is overlooked.

Texts never leave their place on the way; only places and hashes of candidates do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlanes.llm.skew import attach
from freightlanes.llm.storage import stored

ASSIGNED = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
#: Kinds in the order in which spans at the same place are listed: pattern, group of the value, its least length.
KINDS = {
    "assign": (ASSIGNED, 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "random": (r"[A-Za-z0-9+/_-]{24,}", 0, 24),
}
BASE = ("assign", "access", "hex")
#: A value in more owners' texts, or in more repositories without a known owner, is a copied example.
MAX_OWNERS = 2
MAX_REPOSITORIES = 10
MASK = "[SECRET]"
#: So many texts or owners of a value are enough to tell.
_ENOUGH = max(MAX_OWNERS, MAX_REPOSITORIES) + 1
#: Long texts are cut at places by pieces of so many characters.
_PIECE = 1000


def _matches(text: Column, kind: str) -> Column:
    """The matches of one kind, in order: the lengths of the gap before each, of the match and of its value in code
    points, the value's hash, and whether it counts as a candidate."""
    pattern, group, least = KINDS[kind]
    gaps = F.split(text, pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.slice(gaps, 1, F.size(whole)).alias("gap"), whole.alias("whole"), value.alias("value"))

    def match(part: Column, number: Column) -> Column:
        fits = F.length(part["value"]) >= least
        if kind == "random":  # plain words are no credentials
            fits &= part["value"].rlike("[0-9]") & part["value"].rlike("[A-Za-z]")
        return F.struct(
            F.lit(list(KINDS).index(kind)).alias("rank"), F.lit(kind).alias("kind"), number.alias("number"),
            F.length(part["gap"]).alias("gap"), F.length(part["whole"]).alias("size"),
            F.length(part["value"]).alias("value_size"), F.sha2(part["value"], 256).alias("value"), fits.alias("fits"),
        )

    return F.when(text.rlike(pattern), F.transform(parts, match))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, ordered by start and then kind, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _more_pairs(links: Column, most: Column) -> Column:
    """Whether there are more than ``most`` links between a text (``digest``) and a ``holder`` of which no two share either.

    There are not if ``most`` texts and holders together have a part in every link (König's theorem).  Each step of the
    search takes the first link left, and drops all links of its text or all of its holder."""

    def left(rest: Column) -> Column:
        first = F.get(rest, 0)
        return F.array(
            F.filter(rest, lambda link: link["digest"] != first["digest"]), F.filter(rest, lambda link: link["holder"] != first["holder"])
        )

    tries = F.aggregate(F.sequence(F.lit(1), most), F.array(links), lambda found, _: F.flatten(F.transform(found, left)))
    return ~F.exists(tries, lambda rest: F.size(rest) == 0)


def _first(rows: DataFrame, key: list[str], order: list[str], most: int) -> DataFrame:
    """At most ``most`` rows of each key, which leave each task as no more than that."""
    number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("_number", number).where(F.col("_number") <= most).drop("_number")


def _examples(found: DataFrame, placed: DataFrame) -> DataFrame:
    """The values with more owners, or repositories of texts without a known owner, than a live one has.

    Each owner counts with a different text.  ``_ENOUGH`` owners of a text and ``_ENOUGH`` texts of an owner decide as all
    of them would: one of so many is always free.  If a value still has more links than ``_ENOUGH`` times the pairs that
    a live one may have, it has more such pairs, so the links beyond that number are not needed either."""
    known = F.col("owner").isNotNull()
    holders = found.where(F.size("matches") > 0).select(
        "digest", (~known).alias("unowned"), F.when(known, F.col("owner").cast("string")).otherwise(F.col("repository").cast("string")).alias("holder")
    )
    holders = _first(holders.where(F.col("holder").isNotNull()).distinct(), ["digest"], ["unowned", "holder"], _ENOUGH)
    owned = F.min("unowned").over(Window.partitionBy("digest"))
    holders = holders.withColumn("owned", owned).where(F.col("unowned") == F.col("owned")).drop("owned")  # a known owner counts alone
    main = F.min("holder").over(Window.partitionBy("digest"))
    holders = holders.withColumn("other", F.col("holder") != main)
    links = placed.select("value", "digest").distinct().join(holders, "digest")
    links = _first(links, ["value", "unowned", "holder"], ["other", "digest"], _ENOUGH)
    links = _first(links, ["value", "unowned"], ["other", "digest", "holder"], _ENOUGH * (_ENOUGH - 1) + 1)
    most = F.when(F.col("unowned"), MAX_REPOSITORIES).otherwise(MAX_OWNERS)
    values = links.groupBy("value", "unowned").agg(
        F.collect_list(F.struct("digest", "holder")).alias("links"),
        F.count_distinct(F.when(~F.col("other"), F.col("holder"))).alias("pairs"),  # texts with different main holders
    )
    # The search is for the few values that simple counts don't decide.
    many = (F.col("pairs") > most) | (F.size("links") > most * _ENOUGH)
    spread = F.when(F.size("links") <= most, False).when(many, True).otherwise(_more_pairs(F.col("links"), most))
    return values.where(spread).select("value").distinct()


def _candidates(docs: DataFrame, id_col: Column, text: str, owner: str, repository: str) -> tuple[DataFrame, DataFrame]:
    """``(id, digest)`` of each row, and all candidates of each distinct text with ``live`` set where they look live.

    Candidates have ``copies``, the number of rows with their text.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    found = stored(
        docs.select(
            id_col.alias("id"), F.col(owner).alias("owner"), F.col(repository).alias("repository"),
            F.md5(content.cast("binary")).alias("digest"), F.array_compact(F.array(*[_matches(content, kind) for kind in KINDS])).alias("matches"),
        ),
        "candidates",
    )
    matches = found.select("digest", F.explode(F.flatten("matches")).alias("m")).select("digest", "m.*")
    per_text = matches.groupBy("digest", "rank", "kind", "number", "gap", "size", "value_size", "value", "fits").agg(F.count(F.lit(1)).alias("copies"))
    upto = Window.partitionBy("digest", "rank").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    placed = per_text.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(upto).cast("int")).where("fits")
    placed = stored(placed.withColumn("start", F.col("end") - F.col("size")).drop("gap", "size", "number", "fits"), "placed")
    values = placed.groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
    specific = values.join(_examples(found, placed), "value", "left_anti")
    live = stored(specific.select("value", "rows", F.lit(True).alias("live")), "live-values")
    return found.select("id", "digest"), attach(placed, live, "value", "rows", "left")


def scan(docs: DataFrame, id_col: str = "doc_id", text: str = "text", owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """One row per document: its id, ``base`` and ``live`` spans.

    ``base`` has the matches of the kinds in ``BASE``.  ``live`` has all candidates whose value occurs with at most
    ``MAX_OWNERS`` owners, and in at most ``MAX_REPOSITORIES`` repositories whose owner is null; besides the base
    kinds, those can be long random-looking strings.  Both are arrays of ``(start, rank, end, kind)``, in order;
    places count code points, and ends are exclusive.

    A text that several rows have counts for one of their owners only, but for whichever makes the most owners; if none is
    known, the same holds for their repositories.  A null owner or repository counts as none, so it never makes a value an
    example.  Null and empty texts have no spans.  Spans depend on a row's own text alone, so rows with a null or repeated
    id have theirs like any other.
    """
    rows, candidates = _candidates(docs, F.col(id_col), text, owner, repository)
    span = F.struct("start", "rank", "end", "kind")
    spans = candidates.groupBy("digest").agg(
        F.array_sort(F.collect_list(F.when(F.col("kind").isin(*BASE), span))).alias("base"),
        F.array_sort(F.collect_list(F.when(F.col("live"), span))).alias("live"), F.max("copies").alias("copies"),
    )
    spans = stored(spans, "spans")
    none = F.array().cast(spans.schema["base"].dataType)
    return attach(rows, spans, "digest", "copies", "left").select(
        F.col("id").alias(id_col), F.coalesce("base", none).alias("base"), F.coalesce("live", none).alias("live")
    )


def _without(text: Column, places: Column) -> Column:
    """``text`` with ``MASK`` at each of the ordered ``places``, in time that grows with the text alone."""

    def between(pieces: Column, start: Column, end: Column) -> Column:
        first, last = F.floor(start / _PIECE).cast("int"), F.floor(end / _PIECE).cast("int")
        after, before = start - first * _PIECE, end - last * _PIECE
        head, tail = (F.coalesce(F.get(pieces, n), F.lit("")) for n in (first, last))
        inner = F.array_join(F.slice(pieces, first + 2, F.greatest(last - first - 1, F.lit(0))), "")
        across = F.concat(F.substring(head, after + 1, F.lit(_PIECE)), inner, F.substring(tail, F.lit(1), before))
        return F.when(first == last, F.substring(head, after + 1, end - start)).otherwise(across)

    starts = F.concat(F.array(F.lit(0)), F.transform(places, lambda p: p["end"]))
    ends = F.concat(F.transform(places, lambda p: p["start"]), F.array(F.length(text)))
    kept = F.arrays_zip(starts.alias("start"), ends.alias("end"))
    # A lambda's argument is computed once, an outer expression for every element.
    cut = F.array(F.regexp_extract_all(text, F.lit("(?s).{1,%d}" % _PIECE), F.lit(0)))
    return F.transform(cut, lambda pieces: F.array_join(F.transform(kept, lambda k: between(pieces, k["start"], k["end"])), MASK))[0]


def masked(docs: DataFrame, id_col: str = "doc_id", text: str = "text", owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """``docs`` with every live-looking credential (see ``scan``) replaced by ``MASK``; examples and all other text stay.

    ``n_chars``, if there is such a column, is counted anew where a text has changed.  Every row is masked by its own text,
    also with a null or repeated id.  Rows without candidates stay where they are.  ``docs`` may have any other columns.
    """
    _, candidates = _candidates(docs, F.lit(None), text, owner, repository)
    # Overlapping places become one: a place starts a new one if it begins behind all earlier ends.
    places = candidates.where("live").select("digest", "copies", (F.col("end") - F.col("value_size")).alias("start"), "end")
    order = Window.partitionBy("digest").orderBy("start", "end")
    earlier = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = places.withColumn("new", F.coalesce(F.col("start") >= earlier, F.lit(True)).cast("int"))
    numbered = fresh.withColumn("part", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy("digest", "part").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.max("copies").alias("copies"))
    per_text = merged.groupBy("digest").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("places"), F.max("copies").alias("copies"))

    # The row is one column, so that no other column can clash with its own.
    content = F.col("row").getField(text)
    some = F.coalesce(content.rlike("|".join(f"({pattern})" for pattern, _, _ in KINDS.values())), F.lit(False))
    rows = docs.select(F.struct("*").alias("row"))
    with_digest = rows.where(some).withColumn("digest", F.md5(content.cast("binary")))
    joined = attach(with_digest, stored(per_text, "places"), "digest", "copies", "left")
    changed = F.col("places").isNotNull()
    done = joined.withColumn("new", F.when(changed, _without(content, F.col("places"))).otherwise(content))
    columns = {c: F.col("row").getField(c) for c in docs.columns} | {text: F.col("new")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        columns["n_chars"] = F.when(changed, F.length("new").cast(kind)).otherwise(columns["n_chars"])
    return rows.where(~some).select("row.*").unionByName(done.select(*[value.alias(name) for name, value in columns.items()]))
