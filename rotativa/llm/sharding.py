"""Shards of near-equal size through fixed virtual slots.

A record's id hashes to one of a few thousand virtual slots for good. The bytes of each slot
are summed, and a small versioned map says which shard holds which slot. Rebalancing edits
the map: slots that fit stay where they are, the others move to the emptiest shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rotativa.session import new_work_dir

VIRTUAL_SLOTS = 4096


def virtual_slot(record_id: Column, slots: int = VIRTUAL_SLOTS) -> Column:
    """The slot that a record belongs to for good; ids of one type only, null has a slot as well."""
    return F.pmod(F.xxhash64(record_id), F.lit(slots)).cast("int")


def slot_loads(records: DataFrame, id_col: str, size_col: str, slots: int = VIRTUAL_SLOTS) -> DataFrame:
    """(virtual_slot, bytes, rows) for every slot, empty ones included."""
    loads = (records.groupBy(virtual_slot(F.col(id_col), slots).alias("virtual_slot"))
             .agg(F.sum(size_col).alias("bytes"), F.count(F.lit(1)).alias("rows")))
    return (records.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
            .join(F.broadcast(loads), "virtual_slot", "left").na.fill(0, ["bytes", "rows"]))


def edit_slot_map(loads: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """(virtual_slot, shard) with near-equal bytes in shards 0 to ``shards`` - 1.

    With a ``current`` map, the slots of a shard stay, in an order that mixes sizes, as far as they
    fit into an equal share; only the rest moves. Moving slots go, largest first, to the shard with the
    fewest bytes. The one row that holds them all has as many entries as there are slots.
    """
    placed = loads.join(current.select("virtual_slot", F.col("shard").alias("old")), "virtual_slot", "left") \
        if current is not None else loads.withColumn("old", F.lit(None).cast("int"))
    mixed = Window.partitionBy("old").orderBy(F.xxhash64("virtual_slot"), "virtual_slot")
    share = F.ceil(F.sum("bytes").over(Window.partitionBy()) / shards)
    stays = (F.col("old") < shards) & (F.sum("bytes").over(mixed) <= share)
    placed = placed.withColumn("stays", F.coalesce(stays, F.lit(False)))
    gathered = placed.agg(
        F.sort_array(F.collect_list(F.when(~F.col("stays"), F.struct(-F.col("bytes"), "virtual_slot"))))
        .alias("moving"),
        F.array(*(F.coalesce(F.sum(F.when(F.col("stays") & (F.col("old") == s), F.col("bytes"))), F.lit(0))
                  for s in range(shards))).alias("filled"))
    moved = gathered.select(F.explode(F.expr("""
        aggregate(moving, struct(filled, cast(array() as array<int>) as targets),
            (state, slot) -> named_struct(
                'filled', transform(state.filled, (bytes, shard) ->
                    if(shard + 1 = array_position(state.filled, array_min(state.filled)), bytes - slot.col1, bytes)),
                'targets', array_append(state.targets,
                    cast(array_position(state.filled, array_min(state.filled)) - 1 as int))),
            state -> arrays_zip(moving.virtual_slot, state.targets))""")).alias("to"))
    return (placed.where("stays").select("virtual_slot", F.col("old").alias("shard"))
            .unionByName(moved.select(F.col("to.virtual_slot").alias("virtual_slot"), F.col("to.targets").alias("shard"))))


class SlotMap:
    """The versions of a slot-to-shard map, kept as one small table per version in a folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def write(self, version: int, slot_map: DataFrame) -> DataFrame:
        """Store a new version; an existing one is never overwritten."""
        slot_map.coalesce(1).write.mode("error").parquet(f"{self.path}/version={version}")
        return self.read(version)

    def read(self, version: int) -> DataFrame:
        return self.spark.read.schema("virtual_slot int, shard int").parquet(f"{self.path}/version={version}")


def number_in_shard(records: DataFrame, slot_map: DataFrame, id_col: str,
                    slots: int = VIRTUAL_SLOTS) -> DataFrame:
    """``records`` with ``shard`` and ``slot``, the record's place in its shard, gapless from 0.

    Places follow the virtual slots, then the ids, so that no shard is ever sorted as a whole.
    """
    located = records.withColumn("virtual_slot", virtual_slot(F.col(id_col), slots))
    before = (located.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("rows"))
              .join(F.broadcast(slot_map), "virtual_slot")
              .select("virtual_slot", "shard",
                      (F.sum("rows").over(Window.partitionBy("shard").orderBy("virtual_slot")) - F.col("rows"))
                      .alias("first_place")))
    in_slot = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(id_col))
    return (located.withColumn("place", in_slot).join(F.broadcast(before), "virtual_slot")
            .withColumn("slot", (F.col("first_place") + F.col("place") - 1).cast("long"))
            .drop("virtual_slot", "place", "first_place"))


def shard_documents(docs: DataFrame, shards: int = 8, map_dir: str | None = None,
                    slots: int = VIRTUAL_SLOTS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot): every row of ``docs`` in a shard of near-equal bytes.

    ``size`` is the text's UTF-8 bytes plus 1, so null and empty texts count 1; a null text has
    a null checksum. Repeated rows are placed one by one, rows with a null id share a virtual
    slot, and an empty table gives an empty result. The first version of the slot map is
    stored in ``map_dir`` (default: a new folder in the session's work folder).
    """
    sized = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                        F.crc32(F.col("text").cast("binary")).alias("text_crc32"))
    versions = SlotMap(docs.sparkSession, map_dir or new_work_dir(docs.sparkSession, "slot-map"))
    slot_map = versions.write(1, edit_slot_map(slot_loads(sized, "doc_id", "size", slots), shards))
    return number_in_shard(sized, slot_map, "doc_id", slots)
