"""Connected components of a graph by repeated contraction.

In each round every vertex moves to the smallest of itself and its neighbours, and the
links are redrawn between the places moved to. Rounds alternate between the order of the
ids, which resolves stars at once, and an order by a new hash, under which no chain stays
long. The number of links falls by a constant factor in each pair of rounds on average.

Rounds are aggregations and joins over links; no component is ever gathered in one place.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complaintlens.llm.text import saved


def connected_components(links: DataFrame) -> DataFrame:
    """id and ``component_id``, the smallest id reachable, for all that ``links`` (a, b: long) mentions.

    Repeated links and links of an id to itself are allowed; an id with no other link is left out.
    """
    spark = links.sparkSession
    links, moves = links.select("a", "b").where("a <> b"), []
    while True:
        turn = len(moves)

        def place(name: str, turn: int = turn) -> Column:
            key = F.xxhash64(name, F.lit(turn)) if turn % 2 else F.lit(0)
            return F.struct(key.alias("key"), F.col(name).alias("id"))

        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min(place("b")).alias("nearest"))
        move = saved(spark, nearest.select(F.col("a").alias("id"), F.least("nearest", place("a"))["id"].alias("to")), "moves")
        if move.isEmpty():
            break
        moves.append(move)
        for end in ("a", "b"):
            links = links.join(move.select(F.col("id").alias(end), F.col("to").alias(f"{end}_to")), end)
        links = links.select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
        links = saved(spark, links.where("a <> b").distinct(), "links")
    if not moves:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    place_of = moves.pop()
    while moves:
        later = place_of.select(F.col("id").alias("to"), F.col("to").alias("end"))
        place_of = moves.pop().join(later, "to", "left").select("id", F.coalesce("end", "to").alias("to"))
    smallest = place_of.groupBy("to").agg(F.min("id").alias("component_id"))
    return place_of.join(smallest, "to").select("id", "component_id")


def smallest_in_block(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the index of the smallest row it reaches."""
    reach = np.arange(len(linked))
    while len(linked):
        nearer = np.minimum(reach, np.where(linked, reach[None, :], len(linked)).min(axis=1))
        nearer = nearer[nearer]
        if np.array_equal(nearer, reach):
            break
        reach = nearer
    return reach
