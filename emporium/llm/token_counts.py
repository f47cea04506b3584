"""Documents counted in flat token files that have no index, by their end-of-document ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.shared import file_system
from emporium.session import saved

BLOCK_IDS = 4_000_000


def count_document_tokens(spark: SparkSession, files: str, end_id: int, id_bytes: int = 2,
                          block_ids: int = BLOCK_IDS) -> DataFrame:
    """The length of every document in flat files of unsigned integers.

    ``files`` names the files (an address that may hold ``*``). ``end_id`` ends each document
    and must not occur inside any: the files tell no difference. Each file is cut into
    blocks of ``block_ids`` ids, which are searched for ``end_id`` side by side. A
    document that runs over blocks is put together from the last end found in any
    block before, a running maximum over one small row per block.

    Returns file, slot (the document's place in its file, from 0), start, n_tokens
    (with the end id) and ended: false for ids after the last end, which make a
    document of their own. Two ends in a row hold an empty document of one id. An
    empty file has no documents.
    """
    stored = (spark.read.format("binaryFile").load(files)
              .select(F.col("path").alias("file"), F.floor(F.col("length") / id_bytes).alias("n_ids")))
    blocks = (stored.filter("n_ids > 0")
              .select("file", "n_ids", F.explode(F.sequence(
                  F.lit(0), F.floor((F.col("n_ids") - 1) / block_ids))).alias("block"))
              .repartition("file", "block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                first = row["block"] * block_ids
                system, path = file_system(row["file"])
                with system.open_input_file(path) as file:
                    part = file.read_at(min(block_ids, row["n_ids"] - first) * id_bytes, first * id_bytes)
                ends = np.flatnonzero(np.frombuffer(part, f"<u{id_bytes}") == end_id) + first
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["file"]]), pa.array([row["n_ids"]]), pa.array([row["block"]]),
                     pa.array([ends], pa.list_(pa.int64()))], names=["file", "n_ids", "block", "ends"])

    found = saved(blocks.mapInArrow(search, "file string, n_ids long, block long, ends array<long>"),
                  "document-ends")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = (found.select("file", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last"))
                .select("file", "block", F.coalesce(F.max("last").over(before), F.lit(-1)).alias("previous"),
                        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("slots")))
    whole = (found.join(stitched, ["file", "block"])
             .withColumn("starts", F.concat(F.array(F.col("previous") + 1), F.transform("ends", lambda e: e + 1)))
             .select("file", "slots", "starts", F.posexplode("ends").alias("i", "end"))
             .select("file", (F.col("slots") + F.col("i")).alias("slot"), F.get("starts", F.col("i")).alias("start"),
                     (F.col("end") + 1 - F.get("starts", F.col("i"))).alias("n_tokens"), F.lit(True).alias("ended")))
    tails = (found.groupBy("file").agg(F.first("n_ids").alias("n_ids"), F.sum(F.size("ends")).alias("slot"),
                                       F.coalesce(F.max(F.array_max("ends")) + 1, F.lit(0)).alias("start"))
             .filter("start < n_ids")
             .select("file", "slot", "start", (F.col("n_ids") - F.col("start")).alias("n_tokens"),
                     F.lit(False).alias("ended")))
    return whole.unionByName(tails)
