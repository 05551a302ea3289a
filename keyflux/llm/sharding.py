"""Shards of near-equal bytes over fixed virtual slots.

Every document hashes into one of a few thousand slots for good. Bytes are summed per
slot, and a small versioned map says which shard holds each slot. Rebalancing or adding
a shard edits that map: only the documents of the slots it moves change shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from keyflux.session import cut_lineage

SLOTS = 4096
MAP_SCHEMA = "slot int, shard int"


def slot_of(doc_id: Column, slots: int = SLOTS) -> Column:
    """The fixed virtual slot of a document; null ids share one slot."""
    return F.pmod(F.xxhash64(doc_id), F.lit(slots)).cast("int")


def edit_map(slot_bytes: dict[int, int], shards: int, current: list[int]) -> list[int]:
    """The slot-to-shard map ``current`` after moving slots until no move evens out the shards.

    Each step moves one slot from the fullest to the emptiest shard, the one whose size
    comes nearest to half their difference. Shards may be new, and are filled first.
    """
    owner = [shard % shards for shard in current]
    held: list[dict[int, int]] = [{} for _ in range(shards)]
    for slot, shard in enumerate(owner):
        if slot_bytes.get(slot):
            held[shard][slot] = slot_bytes[slot]
    loads = [sum(slots.values()) for slots in held]
    while True:
        full, empty = loads.index(max(loads)), loads.index(min(loads))
        gap = loads[full] - loads[empty]
        movable = [(abs(gap - 2 * size), slot) for slot, size in held[full].items() if size < gap]
        if not movable:
            return owner
        slot = min(movable)[1]
        size = held[full].pop(slot)
        held[empty][slot] = size
        loads[full] -= size
        loads[empty] += size
        owner[slot] = empty


def store_map(spark: SparkSession, sizes: DataFrame, shards: int, folder: str, slots: int = SLOTS) -> DataFrame:
    """Edit the latest map in ``folder`` for ``sizes`` (``slot``, ``size``) and store it as the next version.

    Versions are the folders ``version=0``, ``version=1`` and so on; without an earlier one,
    slots start out dealt in turn. The totals read here are one row per slot.
    """
    totals = {row[0]: row[1] for row in sizes.groupBy("slot").agg(F.sum("size")).collect()}
    current, version = [slot % shards for slot in range(slots)], 0
    if latest := latest_version(spark, folder):
        version = latest
        rows = spark.read.schema(MAP_SCHEMA).parquet(f"{folder}/version={version - 1}").collect()
        current = [row.shard for row in sorted(rows)]
    edited = spark.createDataFrame(list(enumerate(edit_map(totals, shards, current))), MAP_SCHEMA)
    edited.coalesce(1).write.parquet(f"{folder}/version={version}")
    return spark.read.schema(MAP_SCHEMA).parquet(f"{folder}/version={version}")


def latest_version(spark: SparkSession, folder: str) -> int:
    """The number of map versions stored in ``folder``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(path):
        return 0
    names = [status.getPath().getName() for status in store.listStatus(path)]
    return 1 + max([int(name.split("=")[1]) for name in names if name.startswith("version=")], default=-1)


def assign(docs: DataFrame, shards: int, folder: str) -> DataFrame:
    """The rows of ``docs`` with their ``shard``; the slot map is stored in ``folder``.

    A row weighs the UTF-8 bytes of its ``text`` plus one; a null text weighs one. Every
    other column is carried along unchanged, except that an existing ``shard`` is replaced.
    """
    sizes = docs.select(slot_of(F.col("doc_id")).alias("slot"), size_of(F.col("text")).alias("size"))
    slot_map = store_map(docs.sparkSession, sizes, shards, folder)
    placed = docs.drop("shard").withColumn("_slot", slot_of(F.col("doc_id")))
    # One row per slot: small enough to broadcast whatever the input's size.
    return placed.join(F.broadcast(slot_map.withColumnRenamed("slot", "_slot")), "_slot").drop("_slot")


def size_of(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def manifest(docs: DataFrame, shards: int, folder: str) -> DataFrame:
    """``doc_id, size, text_crc32, shard, position`` of every row of ``docs``.

    ``position`` numbers the rows of a shard from 0 without gaps, slot by slot: the slots'
    row counts give each slot its first position, so no shard is sorted in one task.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = cut_lineage(
        docs.select(
            "doc_id",
            size_of(F.col("text")).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            slot_of(F.col("doc_id")).alias("slot"),
        )
    )
    slot_map = store_map(docs.sparkSession, rows, shards, folder)
    before = W.partitionBy("shard").orderBy("slot").rowsBetween(W.unboundedPreceding, -1)
    starts = (
        rows.groupBy("slot")
        .agg(F.count("*").alias("rows"))
        .join(slot_map, "slot")
        .select("slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    )
    within = F.row_number().over(W.partitionBy("slot").orderBy("doc_id", "text_crc32", "size"))
    return (
        rows.withColumn("within", within)
        .join(F.broadcast(starts), "slot")
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("within") - 1).alias("position"))
    )
