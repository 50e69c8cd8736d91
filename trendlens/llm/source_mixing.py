"""Mixing documents of several sources to target weights.

Each source gets a share of the words by its weight.  The share over the
source's own words is a number of copies, such as 1.4: every document is taken
once, and a second time with probability 0.4.  Dependent rounding makes these
probabilities 0 or 1 so that the words of a source stay as they are: two
partners hold fractions, and a random one gives words to the other until one of
them is whole.  Groups of some hundred documents do so side by side; what is left
of each, one document at most, meets the others' rest in the next layer of the
tree.  All of it is made of DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.written import written

#: Documents of a source that are rounded together, on average.
GROUP = 256
#: A word is split into so many parts, which makes every step exact in whole numbers.
PARTS = 1 << 20
_SPACE = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Words of a text, which blanks, tabs and line ends part; 0 for none."""
    return F.length(F.translate(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]+", "x"), _SPACE, "")).cast("bigint")


def share_targets(sources: DataFrame, most: float = 3.0) -> DataFrame:
    """``sources`` (``source, source_size, weight``) with a ``target`` of words for each.

    The targets share the size of all sources by weight, but none is above
    ``most`` times its source's size: what is over goes to the others by weight,
    again and again.  Weights must be above 0.
    """
    cap, capped, level = most * F.col("source_size"), -1, 0.0
    while True:
        over = cap < level * F.col("weight")
        found = sources.agg(
            F.count_if(over), F.sum("source_size"), F.sum(F.when(over, cap)), F.sum(F.when(~over, F.col("weight")))
        ).first()
        if found[0] == capped:
            return sources.withColumn("target", F.least(cap, level * F.col("weight")).cast("double"))
        capped = found[0]
        level = ((found[1] or 0) - (found[2] or 0.0)) / found[3] if found[3] else math.inf


def _luck(*columns) -> Column:
    """A number from 0 up to 1 that follows from the values alone, so that reruns agree."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def _moved(full, part, other_full, other_part, luck) -> Column:
    """What the first of two partners gains (or loses, below 0); afterwards one of them is 0 or full.

    On average nobody gains or loses.
    """
    gain, loss = F.least(full - part, other_part), F.least(part, other_full - other_part)
    return F.when(luck * (gain + loss) < loss, gain).otherwise(-loss)


def _add(ids, new, wanted) -> Column:
    return F.when(wanted, F.array_append(ids, new)).otherwise(ids)


def _state(chosen, id_, full, part) -> Column:
    """``chosen``: documents rounded up; ``id, full, part``: the one that still has a fraction, if any."""
    left = (part > 0) & (part < full)
    values = {"id": F.when(left, id_), "full": F.when(left, full), "part": F.when(left, part)}
    return F.struct(chosen.alias("chosen"), *[v.cast("bigint").alias(k) for k, v in values.items()])


def _round_equal(items: Column, mass: Column, room: Column) -> Column:
    """Round documents of equal probability, the longest first, each with all after it as its partner.

    Whatever a long document gains or loses is spread over the shorter ones, so
    that only a short one can be left with a fraction.  A document that the others
    can't fill, as it is longer than all words to be given, gives its share to them.
    """

    def step(state, item):
        rest = state.room - item.full
        share = (state.mass / state.room * item.full).cast("bigint")
        part = F.least(item.full, state.mass, F.greatest(share, state.mass - rest))
        fills, empties = state.mass >= item.full, rest >= state.mass
        moved = F.when(fills == empties, _moved(item.full, part, rest, state.mass - part, item.luck))
        part = part + moved.otherwise(F.when(empties, -part).otherwise(item.full - part))
        left = (part > 0) & (part < item.full)
        keep = {k: F.when(left, v).otherwise(state[k]).cast("bigint").alias(k) for k, v in (("id", item.id), ("full", item.full), ("part", part))}
        return F.struct(
            _add(state.chosen, item.id, part == item.full).alias("chosen"), *keep.values(), (state.mass - part).alias("mass"), rest.alias("room")
        )

    none = F.lit(None).cast("bigint")
    start = F.struct(
        F.array().cast("array<bigint>").alias("chosen"), none.alias("id"), none.alias("full"), none.alias("part"), mass.alias("mass"), room.alias("room")
    )
    return F.aggregate(items, start, step)


def _round_pairs(items: Column) -> Column:
    """Round documents of different probabilities: the one with a fraction meets the next."""

    def step(state, item):
        moved = _moved(state.full, state.part, item.full, item.part, item.luck)
        mine, other = state.part + moved, item.part - moved
        chosen = _add(_add(state.chosen, state.id, mine == state.full), item.id, other == item.full)
        first = (mine > 0) & (mine < state.full)
        met = _state(chosen, F.when(first, state.id).otherwise(item.id), F.when(first, state.full).otherwise(item.full), F.when(first, mine).otherwise(other))
        return F.when(state.id.isNull(), _state(state.chosen, item.id, item.full, item.part)).otherwise(met)

    none = F.lit(None).cast("bigint")
    start = F.struct(F.array().cast("array<bigint>").alias("chosen"), none.alias("id"), none.alias("full"), none.alias("part"))
    return F.aggregate(items, start, step)


def _rounded_up(items: DataFrame, most_groups: int) -> DataFrame:
    """``id`` of the documents whose fraction becomes 1.

    ``items``: ``source, groups`` (of the source), ``id, full, part``.
    """
    layer, done = 0, []
    while True:
        luck = _luck("id_hash", F.lit(layer))
        dealt = items.withColumn("luck", luck).withColumn("group", F.pmod(F.xxhash64("id_hash", F.lit(-1 - layer)), "groups"))
        each = F.struct((-F.col("full")).alias("down"), "luck", "id", "id_hash", "full", "part")
        together = dealt.groupBy("source", "groups", "group").agg(
            F.sort_array(F.collect_list(each)).alias("items"), F.sum("part").alias("mass"), F.sum("full").alias("room")
        )
        state = _round_pairs(F.col("items")) if layer else _round_equal(F.col("items"), F.col("mass"), F.col("room"))
        found = together.withColumn("state", state)
        hashes = F.get(F.filter("items", lambda x: x.id == F.col("state.id")), F.lit(0))["id_hash"]
        found = written(found.select("source", "groups", "state.chosen", "state.id", "state.full", "state.part", hashes.alias("id_hash")), "rounded")
        done.append(found.select(F.explode("chosen").alias("id")))
        items = found.where("id is not null").drop("chosen").withColumn("groups", F.ceil(F.col("groups") / GROUP))
        if most_groups <= 1:
            last = items.where(_luck("id_hash", F.lit("last")) * F.col("full") < F.col("part"))
            done.append(last.select("id"))
            break
        most_groups, layer = math.ceil(most_groups / GROUP), layer + 1
    chosen = done[0]
    for more in done[1:]:
        chosen = chosen.unionByName(more)
    return chosen


def mix_sources(docs: DataFrame, weights: DataFrame, most: float = 3.0) -> DataFrame:
    """How often a mixture takes each of ``docs`` (``doc_id, text, source``).

    ``weights`` has ``source, weight``, a row for each source, null among them;
    documents of other sources are left out.  Returns a row per document:
    ``doc_id, source, size`` (words), ``source_size, target`` (see
    ``share_targets``), ``copies``, and ``taken``, the words of all copies.  Copies
    are the target over the source's size, rounded up or down.

    Ids may be null.  Rows that repeat id, text and source are taken alike.
    Documents without words have copies, but add nothing.  The result follows
    from the rows alone, in whatever order they come.
    """
    read = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("id_hash"))
    items = read.groupBy("doc_id", "source", "size", "id_hash").agg(F.count("*").alias("rows"))
    items = written(items.withColumn("id", F.monotonically_increasing_id()), "sizes")
    sizes = items.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count("*").alias("items"))
    known = sizes.join(weights.select(F.col("source").alias("_source"), "weight"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    sources = share_targets(written(known, "source-sizes"), most).withColumn("rate", rate)
    sources = written(sources.withColumn("groups", F.ceil(F.col("items") / GROUP)), "source-targets")

    named = sources.withColumnRenamed("source", "_source")
    items = items.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    full = F.col("size") * F.col("rows") * PARTS
    open_ = items.where("size > 0").withColumns({"full": full, "part": F.round((F.col("rate") % 1) * full).cast("bigint")})
    groups = sources.agg(F.max("groups")).first()[0] or 0
    up = _rounded_up(open_.select("source", "groups", "id", "id_hash", "full", "part"), groups).withColumn("more", F.lit(1)).hint("merge")
    copies = F.floor("rate") + F.coalesce("more", F.lit(0))
    return (
        items.join(up, "id", "left")
        .withColumn("copies", copies)
        .withColumn("_row", F.explode(F.sequence(F.lit(1).cast("bigint"), "rows")))
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
    )
