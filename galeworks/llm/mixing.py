"""Mixing sources to target weights by pivotal dependent rounding, in built-in functions only.

A source that should give 1.4 times its words gives every document once, and a second time with
probability 0.4. Independent draws would miss the target by chance. Instead two undecided documents
pool the words that they are still due, and one is chosen to take as many as it can hold, which
decides one of them (Deville and Tillé 1998). The other carries the rest to its next pairing, up a
tree whose nodes are spread over the cluster. Only the last document of a source is rounded alone.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from galeworks.llm.columns import digest, sanitize_text, words
from galeworks.llm.frames import join_lookup, stored, with_running_total

_IDENTITY_COLUMNS = ("doc_id", "source", "text")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """``source`` and ``weight``: the sources by code point, null last, take ``cycle`` in turn."""
    sources = docs.select(isnull("source").alias("unnamed"), "source").distinct()
    numbered = with_running_total(sources, ["unnamed", "source"], lit(1))
    turn = ((col("total") - 1) % len(cycle)).cast("int")
    return numbered.select("source", lit([*map(float, cycle)])[turn].alias("weight"))


def _target_word_count(sources: DataFrame, share: float, max_repeats: int) -> Column:
    """Each source's words: its weight times a level that is raised until all words are shared."""
    weight = col("weight")
    cap = col("source_size") * max_repeats
    level = 0.0
    while True:
        is_full = weight * level >= cap
        total, in_full, open_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_full, cap)),
            F.sum(when(~is_full, weight)),
        ).first()
        raised = (
            (total * share - (in_full or 0)) / open_weight if open_weight else level
        )
        if raised <= level:
            return F.least(weight * level, cap.cast("double"))
        level = raised


def _pivotal_sampling_step(state: Column, other: Column, seed: int) -> Column:
    """Pair the ``open`` document of ``state`` with ``other``; list any that fills up in ``won``.

    A document is due ``mass`` words, between 0 and its ``size``. The odds keep each one's expected
    mass as it was, and the sum of the two never changes.
    """
    one = state["open"]
    pooled = one["mass"] + other["mass"]
    most = F.least(one["size"], pooled)
    least = greatest(pooled - other["size"], lit(0.0))
    draw = (
        shiftrightunsigned(xxhash64(lit(seed), one["unit"], other["unit"]), 11) / 2**53
    )
    first_takes = draw * (most - least) < one["mass"] - least
    taker = when(first_takes, one).otherwise(other)
    giver = when(first_takes, other).otherwise(one)

    def outcome(document: Column, mass: Column, won: Column) -> Column:
        return struct(document.withField("mass", mass).alias("open"), won.alias("won"))

    filled = outcome(
        giver, pooled - taker["size"], array_append(state["won"], taker["unit"])
    )
    return when(pooled >= taker["size"], filled).otherwise(
        outcome(taker, pooled, state["won"])
    )


def _sample_extra_copies(
    undecided: DataFrame, leaves: int, fan_in: int, seed: int
) -> DataFrame:
    """The units that get one more copy. ``undecided`` has ``origin``, ``node`` and ``open``."""
    members = col("members")
    start = struct(
        members[0].alias("open"), F.slice(members["unit"], 1, 0).alias("won")
    )
    others = F.slice(members, 2, size(members))
    played = aggregate(
        others, start, lambda state, other: _pivotal_sampling_step(state, other, seed)
    )
    winners = []
    while True:
        nodes = undecided.groupBy("origin", "node")
        gathered = nodes.agg(sort_array(collect_list("open")).alias("members"))
        level = stored(
            gathered.select("origin", "node", played.alias("state")), "pivots"
        )
        winners.append(level.select(explode("state.won").alias("unit")))
        undecided = level.selectExpr(
            "origin", f"node div {fan_in} AS node", "state.open AS open"
        )
        if leaves == 1:
            last = undecided.filter("2 * open.mass >= open.size").select("open.unit")
            return reduce(DataFrame.union, winners, last)
        leaves = math.ceil(leaves / fan_in)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """Add each row's ``size`` in words, its ``source_size`` and ``target``, and its ``copies``.

    The sources divide ``share`` of all words by their ``weight`` in ``weights``. No target exceeds
    ``max_repeats`` times its source, and what that leaves over goes to the others. A source's
    copies miss its target by at most half of one document. Results depend on ``seed`` and the
    rows, not on their order or partitions.

    A null source is a source; one without a positive weight gives nothing, nor does a text without
    words. Rows equal in ``doc_id``, ``source`` and ``text`` are rounded together, as one document.
    """
    if share < 0 or max_repeats < 1 or fan_in < 2:
        raise ValueError(
            "share must be at least 0, max_repeats at least 1 and fan_in at least 2"
        )
    sized = docs.select(
        digest(*_IDENTITY_COLUMNS).alias("unit"),
        digest("source").alias("origin"),
        size(words(sanitize_text())).cast("long").alias("size"),
    )
    units = stored(
        sized.groupBy(*sized.columns).agg(F.sum("size").alias("words")), "mix-units"
    )
    weighted = weights.filter("weight > 0").groupBy(digest("source").alias("origin"))
    sources = (
        units.groupBy("origin")
        .agg(
            F.sum("words").alias("source_size"),
            ceil(count("*") / fan_in).alias("leaves"),
        )
        .join(
            weighted.agg(F.sum("weight").cast("double").alias("weight")),
            "origin",
            "left",
        )
    )
    sources = stored(sources.fillna(0.0, "weight"), "mix-sources")
    targets = sources.withColumn(
        "target", _target_word_count(sources, share, max_repeats)
    )
    units = join_lookup(units, col("origin"), targets, "inner")

    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    mass = (rate - floor(rate)) * col("words")
    undecided = units.filter(mass > 0).select(
        "origin",
        pmod(xxhash64(lit(seed), "unit"), col("leaves")).alias("node"),
        struct("unit", col("words").alias("size"), mass.alias("mass")).alias("open"),
    )
    leaves = sources.agg(F.max("leaves")).first()[0] or 1
    extra = _sample_extra_copies(undecided, leaves, fan_in, seed).withColumn(
        "extra", lit(1)
    )
    copies = (floor(rate) + coalesce("extra", lit(0))).cast("int").alias("copies")
    plan = units.join(extra, "unit", "left").select(
        "unit", "size", "source_size", "target", copies
    )
    return join_lookup(docs, digest(*_IDENTITY_COLUMNS), plan, "inner")


def apply_mix(planned: DataFrame) -> DataFrame:
    """Each row of :func:`plan_mix` as often as it has ``copies``, numbered from 0 in ``copy``."""
    numbers = sequence(lit(0), col("copies") - 1)
    return planned.filter("copies > 0").withColumn("copy", explode(numbers))
