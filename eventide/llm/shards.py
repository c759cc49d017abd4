"""Balanced shards: longest processing time first, copies kept together.

Equal texts form a group that must not be split. Groups large enough to
matter one by one are few, whatever the corpus size, because their sizes add
up to the total; all smaller groups are first bundled by hash. A heap then
gives every unit, largest first, to the least-loaded shard.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from eventide.session import cut_lineage


def longest_first(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """The shard of each unit: largest unit first, always to the least-loaded shard."""
    heap = [(0, shard) for shard in range(shards)]
    out = {}
    for unit, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(heap)
        out[unit] = shard
        heapq.heappush(heap, (load + size, shard))
    return out


def assign_shards(docs: DataFrame, shards: int = 8, bundles: int = 8192,
                  rows_per_cell: int = 1_000_000) -> DataFrame:
    """Shard and slot of every document, shards nearly equal in bytes.

    A document's size is the UTF-8 length of its text plus 1; a null text
    counts as empty. Groups above 1/``bundles`` of the total (fewer than
    ``bundles``) are placed one by one, so at most twice ``bundles`` sizes
    reach the driver. Slots number the documents of a shard without gaps from
    0. Rows that repeat get slots of their own; an empty table gives an empty
    result; a single text larger than a shard's share makes its shard larger.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    items = cut_lineage(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("group")), "shard-items")
    rows, total = items.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    groups = items.groupBy("group").agg(F.sum("size").alias("size"))
    large = F.col("size") * bundles > total
    bundle = F.pmod("group", F.lit(bundles)).cast("long")
    units = (groups.groupBy(large.alias("large"), F.when(large, F.col("group")).otherwise(bundle).alias("unit"))
             .agg(F.sum("size").alias("size"))).collect()  # fewer than 2 * bundles rows
    placed = longest_first({(u["large"], u["unit"]): u["size"] for u in units}, shards)

    def table(is_large: bool, key: str, shard: str) -> DataFrame:
        rows_ = [(unit, shard_) for (big, unit), shard_ in placed.items() if big == is_large]
        return F.broadcast(spark.createDataFrame(rows_, f"{key} long, {shard} int"))

    # Number rows cell by cell, so that no task orders a whole shard.
    cell = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(rows // rows_per_cell + 1))
    dealt = (items.withColumn("bundle", bundle)
             .join(table(True, "group", "own_shard"), "group", "left")
             .join(table(False, "bundle", "bundle_shard"), "bundle", "left")
             .select("doc_id", "size", "text_crc32", F.coalesce("own_shard", "bundle_shard").alias("shard"),
                     cell.alias("cell")))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("shard", "cell").count()
               .select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    within = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32"))
    return (dealt.join(offsets, ["shard", "cell"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + within - 1).alias("slot")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of the corpus, balanced by bytes."""
    return assign_shards(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
