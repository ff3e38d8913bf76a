"""Exact duplicates by naming blocks, free of collisions.

Texts are cut into blocks of a fixed size. All blocks are sorted, and each gets
the rank of its content among the distinct blocks as its name, so equal blocks
and no others share a name. Adjacent names are then joined into pairs, and the
pairs are named the same way, until each document has one name left. Two
documents end in the same round with the same name exactly if their texts are
equal. Only the first round moves text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

BLOCK_BYTES = 8192
RANKED = "row bigint, pos int, blocks int, doc_id bigint, sha string, part int, rank bigint, edge binary"


def _rank_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the distinct keys of a sorted partition; its first and last row keep their key."""
    part, rank, last, held = TaskContext.get().partitionId(), -1, None, None

    def finish(fields: list, count: int, edges: dict[int, bytes]) -> pa.RecordBatch:
        edge = pa.array([edges.get(0), *[None] * (count - 2), edges.get(count - 1)][:count] if count > 1
                        else [edges.get(0)], pa.binary())
        return pa.RecordBatch.from_arrays([*fields, edge], names=["row", "pos", "blocks", "doc_id", "sha", "part", "rank", "edge"])

    first = True
    for batch in batches:
        count = batch.num_rows
        if not count:
            continue
        if held is not None:
            yield finish(*held)
        keys = batch.column("key")
        fresh = np.ones(count, dtype=bool)
        fresh[0] = keys[0].as_py() != last
        fresh[1:] = pc.not_equal(keys.slice(1), keys.slice(0, count - 1)).to_numpy(zero_copy_only=False)
        ranks = rank + np.cumsum(fresh)
        rank, last = int(ranks[-1]), keys[count - 1].as_py()
        fields = [batch.column(n) for n in ("row", "pos", "blocks", "doc_id", "sha")]
        held = ([*fields, pa.array(np.full(count, part, np.int32)), pa.array(ranks)], count, {0: keys[0].as_py()} if first else {})
        first = False
    if held is not None:
        held[2][held[1] - 1] = last
        yield finish(*held)


def name_keys(rows: DataFrame) -> DataFrame:
    """Replace ``key`` by ``name``: the rank of its content among all distinct keys.

    Keys are sorted by their digest, which keeps the sampled range bounds short;
    names come from comparing the keys themselves. Sorting also by row spreads a
    frequent key over partitions. A partition that starts with the key that the
    one before ended with goes on with its name.
    """
    sorted_rows = rows.withColumn("digest", F.unhex(F.sha2("key", 256))).orderBy("digest", "row", "pos")
    ranked = stored(sorted_rows.drop("digest").mapInArrow(_rank_sorted, RANKED), "block-names")
    parts = ranked.where(F.col("edge").isNotNull()).groupBy("part").agg(
        F.min_by("edge", "rank").alias("head"), F.max_by("edge", "rank").alias("tail"),
        (F.max("rank") + 1).alias("keys"))
    # one row per partition
    order = Window.orderBy("part")
    joined = F.coalesce((F.col("head") == F.lag("tail").over(order)).cast("int"), F.lit(0))
    bases = parts.withColumn("joined", joined).select(
        "part", (F.sum("keys").over(order) - F.col("keys") - F.sum("joined").over(order)).alias("base"))
    return ranked.join(F.broadcast(bases), "part").select(
        "row", "pos", "blocks", "doc_id", "sha", (F.col("base") + F.col("rank")).alias("name"))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the largest id stays; of rows that repeat that id
    as well, one stays. Null texts count as empty, a null id is smaller than any
    other. Other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("bigint").alias("doc_id"),
                       F.sha2(text, 256).alias("sha"), text.alias("text"))
    count = F.greatest(F.lit(1), F.ceil(F.octet_length("text") / BLOCK_BYTES)).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.substring(F.col("text"), i * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)))
    names = name_keys(rows.select("row", "doc_id", "sha", count.alias("blocks"), F.posexplode(blocks).alias("pos", "key")))
    longest = names.agg(F.max("blocks")).first()[0] or 1
    done, level = names.where("blocks = 1").withColumn("level", F.lit(0)), 0
    while longest > 1:
        longest, level = (longest + 1) // 2, level + 1
        number = F.lpad(F.hex("name"), 16, "0")
        # a pair is two rows at most; the last name of an odd row stays alone
        pairs = names.where("blocks > 1").groupBy("row", F.floor(F.col("pos") / 2).cast("int").alias("pos")).agg(
            F.ceil(F.max("blocks") / 2).cast("int").alias("blocks"), F.max("doc_id").alias("doc_id"), F.max("sha").alias("sha"),
            F.concat_ws("-", F.max(F.when(F.col("pos") % 2 == 0, number)), F.max(F.when(F.col("pos") % 2 == 1, number)))
            .cast("binary").alias("key"))
        names = name_keys(pairs)
        done = done.unionByName(names.where("blocks = 1").withColumn("level", F.lit(level)))
    done = stored(done, "text-names")
    groups = done.groupBy("level", "name").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    return done.join(groups, ["level", "name"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), F.col("sha").alias("text_sha256"))
