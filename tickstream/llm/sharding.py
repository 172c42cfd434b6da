"""Sharding through fixed virtual slots and a versioned slot-to-shard map.

A record's slot depends on its id alone and never changes. Which shard holds a
slot is written in a small map. Rebalancing edits the map: it moves single slots
from the fullest shard to the emptiest, so that shards hold nearly equal bytes
and all records of the other slots stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstream.llm.tables import stored

#: Virtual slots. Fixed for the life of a dataset; it bounds the map and its statistics.
SLOTS = 4096


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record's key."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def sized(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """Id, ``size`` (UTF-8 bytes of the text plus one), ``text_crc32`` and ``virtual_slot`` of each record.

    A null text has no bytes. A record without an id is hashed by its text's checksum.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return rows.withColumn("virtual_slot", slot_of(F.coalesce(F.col(id_col).cast("long"), F.col("text_crc32")), slots))


def rebalanced(shard_of: dict[int, int], size_of: dict[int, int], shards: int) -> dict[int, int]:
    """An edited map whose shards hold nearly equal bytes.

    Slots of shards that no longer exist are dealt anew. Then one slot at a time
    moves from the fullest to the emptiest shard, the one that best halves their
    difference, until no move brings the two closer.
    """
    edited = {slot: shard if shard < shards else slot % shards for slot, shard in shard_of.items()}
    held: list[set[int]] = [set() for _ in range(shards)]
    for slot, shard in edited.items():
        if size_of.get(slot):
            held[shard].add(slot)
    load = [sum(size_of[s] for s in slots) for slots in held]
    while True:
        full, empty = load.index(max(load)), load.index(min(load))
        gap = load[full] - load[empty]
        movable = [s for s in held[full] if size_of[s] < gap]
        if not movable:
            return edited
        slot = min(movable, key=lambda s: (abs(gap - 2 * size_of[s]), s))
        held[full].remove(slot)
        held[empty].add(slot)
        load[full] -= size_of[slot]
        load[empty] += size_of[slot]
        edited[slot] = empty


def first_map(slots: int, shards: int) -> dict[int, int]:
    """The map of a new dataset: slots are dealt round-robin."""
    return {slot: slot % shards for slot in range(slots)}


def write_map(spark: SparkSession, path: str, version: int, shard_of: dict[int, int]) -> None:
    """Store one version of the map beside the earlier ones; a version is never overwritten."""
    rows = spark.createDataFrame(sorted(shard_of.items()), "virtual_slot int, shard int")
    rows.coalesce(1).write.parquet(f"{path}/version={version}")


def read_map(spark: SparkSession, path: str, version: int | None = None) -> tuple[int, dict[int, int]]:
    """A stored version of the map, the latest by default."""
    table = spark.read.parquet(path)
    if version is None:
        version = table.agg(F.max("version")).first()[0]
    return version, {r.virtual_slot: r.shard for r in table.where(F.col("version") == version).collect()}


def place(rows: DataFrame, shards: int, map_path: str, slots: int = SLOTS) -> DataFrame:
    """Give each sized record its ``shard`` and its gapless place ``slot`` in that shard.

    ``rows`` comes from :func:`sized`. The map at ``map_path`` is created when it
    has no version yet, then edited for the bytes that the slots hold now. Only
    per-slot totals, at most ``slots`` rows, reach the driver. Places are counted
    within each virtual slot and moved on by the rows of the slots before it.
    """
    spark = rows.sparkSession
    totals = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).collect()
    if _exists(spark, map_path):
        version, shard_of = read_map(spark, map_path)
    else:
        version, shard_of = 0, first_map(slots, shards)
        write_map(spark, map_path, version, shard_of)
    edited = rebalanced(shard_of, {r.virtual_slot: r.bytes for r in totals}, shards)
    if edited != shard_of:
        write_map(spark, map_path, version + 1, edited)
    before, starts = [0] * shards, []
    for r in sorted(totals):
        shard = edited[r.virtual_slot]
        starts.append((r.virtual_slot, shard, before[shard]))
        before[shard] += r.rows
    lookup = spark.createDataFrame(starts, "virtual_slot int, shard int, start long")
    within = Window.partitionBy("virtual_slot").orderBy(*(c for c in rows.columns if c != "virtual_slot"))
    return (
        rows.withColumn("slot", F.row_number().over(within).cast("long") - 1)
        .join(F.broadcast(lookup), "virtual_slot")
        .withColumn("slot", F.col("slot") + F.col("start"))
        .drop("start")
    )


def _exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def shard_documents(
    docs: DataFrame, shards: int, map_path: str, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS
) -> DataFrame:
    """Shard whole documents by bytes: id, size, text_crc32, virtual_slot, slot and shard.

    Repeated rows count one by one; an empty table gives no rows.
    """
    return place(stored(sized(docs, id_col, text_col, slots), "sized-records"), shards, map_path, slots)
