"""Deal documents to shards of equal bytes, tokens and rows.

Vector bin packing places one group at a time, so it cannot run over every
document of a large corpus. The documents are therefore first gathered into
lots, whose number depends on the number of shards only. Equal texts are
placed together: they share a lot or, if they are many, have several lots that
the packer takes as one. Only copies that no shard could hold are dealt to
several shards. What is placed is a vector of bytes, tokens and rows; the
packer takes the heaviest first and puts it where the dot product with the
shard's remaining capacity is highest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsieve.llm.common import stored, text_or_empty

#: Lots per shard: more give a finer balance and a longer table on the driver.
LOTS_PER_SHARD = 256

#: Weights of bytes, tokens and rows in the dot product: bytes must come out near equal, the others decide between close shards.
WEIGHTS = (256.0, 1.0, 1.0)

#: Bytes counted per document besides its text.
OVERHEAD = 16


def pack(sizes: np.ndarray, shards: int, weights: tuple[float, ...] = WEIGHTS) -> np.ndarray:
    """The shard of each vector, heaviest first to the best dot product."""
    share = sizes / np.maximum(sizes.sum(axis=0), 1) * shards
    residual = np.ones((shards, sizes.shape[1]))
    placed = np.zeros(len(sizes), dtype=np.int64)
    for i in np.lexsort((np.arange(len(sizes)), -share[:, 0])):
        best = int(np.argmax(residual @ (share[i] * weights)))
        placed[i] = best
        residual[best] -= share[i]
    return placed


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, size, text_crc32, shard and slot.

    ``size`` is the text's UTF-8 bytes plus a fixed overhead; a NULL text has
    no bytes. ``slot`` numbers the documents of a shard from 0 without gaps.
    Repeated keys are separate documents. An empty table gives no rows.
    """
    spark = docs.sparkSession
    raw = F.encode(text_or_empty(text), "UTF-8")
    facts = stored(
        docs.select(
            F.col(key),
            (F.octet_length(raw) + OVERHEAD).cast("long").alias("size"),
            F.crc32(raw).alias("text_crc32"),
            F.size(F.split(text_or_empty(text), " ")).cast("long").alias("tokens"),
            F.xxhash64(text_or_empty(text)).alias("grp"),
        ),
        "shard-facts",
    )
    lots = shards * LOTS_PER_SHARD
    total = facts.agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).first()
    if not total["rows"]:
        return facts.select(key, "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    # A heavy group exceeds a fixed share of all bytes or rows, so there are at most 2 * lots of them.
    # Its rows are numbered in several lots, so that no task gets them all.
    share = F.greatest(F.col("g_size") / total["size"], F.col("g_rows") / total["rows"]) * lots
    heavy = (
        facts.groupBy("grp")
        .agg(F.sum("size").alias("g_size"), F.count(F.lit(1)).alias("g_rows"))
        .where((share > 1) & (F.col("g_rows") > 1))
        .select("grp", F.ceil(share).alias("pieces"), (share <= LOTS_PER_SHARD).alias("fits"))
    )
    piece = F.pmod(F.xxhash64(key, F.lit(1)), F.col("pieces"))
    in_lots = (
        facts.join(F.broadcast(heavy), on="grp", how="left")
        .withColumn("lot", F.when(F.col("pieces").isNull(), F.pmod("grp", F.lit(lots))).otherwise(F.xxhash64("grp", piece)))
        .withColumn("unit", F.when(F.col("fits"), F.col("grp")).otherwise(F.col("lot")))
    )
    vectors = in_lots.groupBy("unit", "lot").agg(
        F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")
    )
    lot_table = vectors.orderBy("unit", "lot").toPandas()  # at most 5 * lots rows
    units = lot_table.groupby("unit")[["size", "tokens", "rows"]].sum()
    lot_table["shard"] = lot_table["unit"].map(dict(zip(units.index, pack(units.to_numpy(float), shards))))
    lot_table["first"] = lot_table.groupby("shard")["rows"].cumsum() - lot_table["rows"]
    placed = spark.createDataFrame(lot_table[["unit", "lot", "shard", "first"]], "unit long, lot long, shard int, first long")
    order = Window.partitionBy("unit", "lot").orderBy(key, "text_crc32", "size")
    return (
        in_lots.withColumn("nth", F.row_number().over(order) - 1)
        .join(F.broadcast(placed), on=["unit", "lot"])
        .select(key, "size", "text_crc32", "shard", (F.col("first") + F.col("nth")).alias("slot"))
    )
