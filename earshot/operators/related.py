"""Artists that share their listeners.

Most artists have few listeners, and many of them the very same ones. Such
artists are compared once, as a circle.

Circles are dealt out to parts. A task gets two parts with all their listeners,
counts who is shared by each pair of circles and passes on the nearest ones
only. So pairs never leave the task that counts them, however many artists a
keen listener has heard.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.session import shared_folder

# Executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Parts that circles are dealt out to. Every listener's circles are sent once for each.
PARTS = 16
#: Circles of a part, counted once for each of their listeners. There are more parts if they would be larger.
CIRCLES_PER_PART = 5_000_000

_NEAREST = "part int, place int, other_part int, other_place int, shared bigint, similarity double"


def _circles(known: DataFrame) -> DataFrame:
    """Artists with the ``circle`` of all that have the same listeners, named for its first member.

    Sets of listeners are told apart by their size and two sums of 64-bit hashes.
    """
    sums = [F.sum(F.xxhash64(F.lit(seed), "listener").cast("decimal(38,0)")).alias(f"sum{seed}") for seed in (1, 2)]
    artists = known.groupBy("artist_name").agg(F.count(F.lit(1)).alias("listeners"), *sums)
    alike = ["listeners", "sum1", "sum2"]
    return artists.join(artists.groupBy(*alike).agg(F.min("artist_name").alias("circle")), alike).drop("sum1", "sum2")


def _nearest_in_part(own: pa.Table, others: pa.Table, most: int, least: int) -> dict[str, np.ndarray]:
    """For each circle of one part the ``most`` nearest of another that share ``least`` listeners with it.

    Both tables have a ``listener`` as a number, and the ``places`` of the circles the listener knows.
    """
    circles, theirs = (x["places"].combine_chunks() for x in (own, others))
    sizes, their_sizes = (np.diff(x.offsets.to_numpy()) for x in (circles, theirs))
    place, their_place = circles.flatten().to_numpy(), theirs.flatten().to_numpy()
    fans = np.repeat(own["listener"].to_numpy(), sizes)[np.argsort(place, kind="stable")]
    # Where the circles of each listener begin in their_place, and how many there are.
    begin, known = np.zeros((2, 1 + max(own["listener"].to_numpy().max(), others["listener"].to_numpy().max())), np.int64)
    begin[others["listener"].to_numpy()] = np.cumsum(their_sizes) - their_sizes
    known[others["listener"].to_numpy()] = their_sizes
    listeners = np.bincount(their_place)
    found = []
    for circle, who in enumerate(np.split(fans, np.cumsum(np.bincount(place))[:-1])):
        counts = known[who]
        upto = np.cumsum(counts)
        met = np.arange(upto[-1]) + np.repeat(begin[who] - upto + counts, counts)
        shared = np.bincount(their_place[met], minlength=len(listeners))
        other = np.flatnonzero(shared >= least)
        both = shared[other]
        similarity = both / (len(who) + listeners[other] - both)
        if len(other) > most:
            near = similarity >= np.partition(similarity, -most)[-most]
            other, both, similarity = other[near], both[near], similarity[near]
        best = np.lexsort((other, -both, -similarity))[:most]
        found.append((np.full(len(best), circle), other[best], both[best], similarity[best]))
    return dict(zip(("place", "other_place", "shared", "similarity"), map(np.concatenate, zip(*found, strict=True)), strict=True))


def _nearest_in_parts(rows: pa.Table, most: int, least: int) -> pa.Table:
    """The nearest circles of two parts, ``one`` and ``two``, in both directions."""
    numbers = rows["listener"].dictionary_encode(null_encoding="encode").combine_chunks().indices
    rows = rows.set_column(rows.schema.get_field_index("listener"), "listener", numbers)
    one, two = (rows[x][0].as_py() for x in ("one", "two"))
    parts = {x: rows.filter(pa.array(rows["part"].to_numpy() == x)) for x in (one, two)}
    schema = pa.schema(
        [(x, pa.int32()) for x in ("part", "place", "other_part", "other_place")] + [("shared", pa.int64()), ("similarity", pa.float64())]
    )
    tables = [schema.empty_table()]
    for x, y in {(one, two), (two, one)}:
        if len(parts[x]) and len(parts[y]):
            near = _nearest_in_part(parts[x], parts[y], most, least)
            near |= {"part": np.full(len(near["place"]), x), "other_part": np.full(len(near["place"]), y)}
            tables.append(pa.table([pa.array(near[f.name]).cast(f.type) for f in schema], schema=schema))
    return pa.concat_tables(tables)


def _nearest_circles(known: DataFrame, sizes: DataFrame, most: int, least: int) -> DataFrame:
    """For each circle the ``most`` nearest, itself included: ``circle, other, shared, similarity``. Ties go by name."""

    def nearest(rows: pa.Table) -> pa.Table:
        return _nearest_in_parts(rows, most, least)

    total = sizes.agg(F.sum("listeners")).first()[0] or 0
    parts = max(PARTS, -(-total // CIRCLES_PER_PART))
    by_name = Window.partitionBy("part").orderBy("circle")
    placed = sizes.withColumn("part", F.pmod(F.xxhash64("circle"), F.lit(parts)).cast("int")).select(
        "circle", "part", (F.row_number().over(by_name) - 1).alias("place")
    )
    heard = (
        known.join(placed, known.artist_name == placed.circle)
        .groupBy("listener", "part")
        .agg(F.collect_list("place").alias("places"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        .select(F.least("part", "with").alias("one"), F.greatest("part", "with").alias("two"), "listener", "part", "places")
    )
    pairs = heard.repartition(parts * (parts + 1) // 2, "one", "two").groupBy("one", "two")
    near = pairs.applyInArrow(nearest, _NEAREST)
    others = placed.select(F.col("circle").alias("other"), F.col("part").alias("other_part"), F.col("place").alias("other_place"))
    order = Window.partitionBy("part", "place").orderBy(F.desc("similarity"), F.desc("shared"), "other")
    return (
        near.join(others, ["other_part", "other_place"])
        .withColumn("nth", F.row_number().over(order))
        .where(F.col("nth") <= most)
        .join(placed, ["part", "place"])
        .select("circle", "other", "shared", "similarity")
    )


def related_artists(plays: DataFrame, k: int = 10, min_shared: int = 2) -> DataFrame:
    """For each artist the ``k`` others whose listeners are most alike: ``artist_name, rank, related_artist, shared, similarity``.

    ``plays`` has ``listener`` and ``artist_name``; plays without a known artist
    don't count. ``similarity`` is the share of listeners who know both among
    those who know at least one. Ties go to more shared listeners, then by name.
    Artists sharing fewer than ``min_shared`` listeners aren't related.
    """
    known = plays.where("artist_name not in ('', 'Unknown')").select("listener", "artist_name").distinct()
    shared_folder(plays.sparkSession)
    artists = _circles(known).where(F.col("listeners") >= max(min_shared, 1)).checkpoint()
    named = Window.partitionBy("circle").orderBy("artist_name")
    first = artists.withColumn("place", F.row_number().over(named)).where(F.col("place") <= k + 1).drop("place")
    sizes = artists.where("artist_name = circle").select("circle", "listeners")
    # One more than asked for, as an artist is itself among those of its circle.
    nearest = _nearest_circles(known, sizes, k + 1, max(min_shared, 1))
    alike = [F.desc("similarity"), F.desc("shared")]
    members = first.select(F.col("circle").alias("other"), F.col("artist_name").alias("related_artist"))
    best = (
        nearest.join(members, "other")
        .withColumn("place", F.row_number().over(Window.partitionBy("circle").orderBy(*alike, "related_artist")))
        .where(F.col("place") <= k + 1)
        .select("circle", "related_artist", "shared", "similarity")
    )
    ranked = artists.select("artist_name", "circle").join(best, "circle").where("artist_name <> related_artist")
    rank = F.row_number().over(Window.partitionBy("artist_name").orderBy(*alike, "related_artist"))
    return (
        ranked.withColumn("rank", rank.cast("bigint"))
        .where(F.col("rank") <= k)
        .select("artist_name", "rank", "related_artist", "shared", "similarity")
    )
