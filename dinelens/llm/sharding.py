"""Shards of even byte size that keep linked documents together.

Documents with equal texts are linked.  Balanced label propagation starts from a
random shard per linked document and lets each move to the shard where most of
its neighbours are, as far as that shard's capacity allows; a group too large for
one shard fills several.  Documents without links then fill the shards up to
equal size.

Moves are decided for piles of documents (a bounded number, by hash), so the
driver sees sums only and every decision joins back to the documents.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinelens.session import stage

PILES = 4096


def _pile(*key: str | Column, piles: int = PILES) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(piles)).cast("int")


def _propagate(linked: DataFrame, shards: int, capacity: float) -> DataFrame:
    """`linked` (key, size, ...) with a `shard` each: rounds of moves towards the neighbours' shard."""
    totals = linked.groupBy("key").agg(F.sum("size").alias("group_size"))
    # A large group moves in pieces, a small one as a whole.
    placed = stage(linked.join(totals, "key").withColumns({
        "shard": F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(shards)).cast("int"),
        "pile": F.when(F.col("group_size") > capacity / 64, _pile("doc_id", "key", piles=512))
        .otherwise(_pile("key", piles=512)),
    }).drop("group_size"), "shards")
    cut = None
    while True:
        votes = placed.groupBy("key", "shard").agg(F.count(F.lit(1)).alias("votes"))
        favourite = votes.groupBy("key").agg(
            F.max(F.struct("votes", -F.col("shard"))).alias("most"), F.sum("votes").alias("members")).select(
            "key", (-F.col("most")["col2"]).alias("wish"), (F.col("members") - F.col("most.votes")).alias("apart"))
        now_cut = favourite.agg(F.sum("apart")).first()[0] or 0
        if now_cut == 0 or (cut is not None and now_cut >= cut):
            return placed.drop("pile")
        cut = now_cut
        wishing = placed.join(favourite.select("key", "wish"), "key")
        # At most shards x shards x 512 sums.
        piles = wishing.groupBy("shard", "wish", "pile").agg(F.sum("size").alias("size")).collect()
        load = [0] * shards
        for p in piles:
            load[p["shard"]] += p["size"]
        moves, waiting = [], sorted((p for p in piles if p["shard"] != p["wish"]), key=lambda p: (-p["size"], *p))
        while True:
            refused = []
            for p in waiting:
                if load[p["wish"]] + p["size"] <= capacity:
                    load[p["wish"]] += p["size"]
                    load[p["shard"]] -= p["size"]
                    moves.append((p["shard"], p["wish"], p["pile"], True))
                else:
                    refused.append(p)
            if len(refused) == len(waiting):
                break
            waiting = refused
        accepted = placed.sparkSession.createDataFrame(moves, "shard int, wish int, pile int, moves boolean")
        placed = stage(wishing.join(F.broadcast(accepted), ["shard", "wish", "pile"], "left").select(
            *(c for c in placed.columns if c != "shard"),
            F.when(F.col("moves"), F.col("wish")).otherwise(F.col("shard")).alias("shard")), "shards")


def assign_shards(docs: DataFrame, shards: int = 8, text: str = "text") -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard (0 to shards - 1) and slot.

    size is the text's UTF-8 bytes plus one; shards get near equal sums of it.
    slot numbers the documents of a shard from 0 without gaps.  NULL and empty
    texts are equal to each other.  Repeated rows get a slot each.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    sized = stage(docs.select(
        "doc_id", (F.octet_length(value) + 1).cast("long").alias("size"), F.crc32(value).alias("text_crc32"),
        F.struct(F.xxhash64(value), F.crc32(value), F.octet_length(value)).alias("key")), "shard-sizes")
    total = sized.agg(F.sum("size")).first()[0] or 0
    copies = sized.groupBy("key").agg(F.count(F.lit(1)).alias("copies"))
    counted = stage(sized.join(copies, "key"), "shard-copies")
    linked = _propagate(counted.where("copies > 1").drop("copies"), shards, total / shards)
    single = counted.where("copies = 1").drop("copies").withColumn("pile", _pile("doc_id", "key", piles=8 * PILES))

    # Largest pile first, always into the emptiest shard.
    load = {r["shard"]: r["size"] for r in linked.groupBy("shard").agg(F.sum("size").alias("size")).collect()}
    emptiest = [(load.get(s, 0), s) for s in range(shards)]
    heapq.heapify(emptiest)
    homes = []
    for size, pile in sorted(((r["size"], r["pile"]) for r in single.groupBy("pile").agg(
            F.sum("size").alias("size")).collect()), reverse=True):
        used, shard = heapq.heappop(emptiest)
        homes.append((pile, shard))
        heapq.heappush(emptiest, (used + size, shard))
    spark = docs.sparkSession
    settled = single.join(F.broadcast(spark.createDataFrame(homes, "pile int, shard int")), "pile")
    columns = ["doc_id", "size", "text_crc32", "shard"]
    return number_slots(stage(linked.select(columns).unionByName(settled.select(columns)), "shards-settled"))


def number_slots(placed: DataFrame) -> DataFrame:
    """`placed` plus slot: a gapless number from 0 within each shard.

    Each shard is cut into PILES by hash; piles are numbered on their own, behind
    the documents of the piles before them.
    """
    piled = placed.withColumn("pile", _pile("doc_id", "text_crc32"))
    bases, at = [], {}
    for r in sorted(piled.groupBy("shard", "pile").count().collect()):
        bases.append((r["shard"], r["pile"], at.get(r["shard"], 0)))
        at[r["shard"]] = bases[-1][2] + r["count"]
    offsets = placed.sparkSession.createDataFrame(bases, "shard int, pile int, base long")
    order = Window.partitionBy("shard", "pile").orderBy("doc_id", "text_crc32", "size")
    return piled.withColumn("row", F.row_number().over(order)).join(
        F.broadcast(offsets), ["shard", "pile"]).select(
        *placed.columns, (F.col("base") + F.col("row") - 1).alias("slot"))
