"""Parent-link hierarchies: root and depth of every node by pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landform.session import work_dir


def roots_and_depths(nodes: DataFrame, id_col: str, parent_col: str, max_rounds: int = 64) -> DataFrame:
    """Root and link count of every node following parent links (acyclic).

    A blank parent, or a parent id missing from the table, ends a chain. Each round replaces
    every pointer by its pointer's pointer, so a chain of length L settles in about log2(L)
    rounds of one shuffle join each; lineage is cut with a reliable checkpoint every round.
    """
    work_dir(nodes.sparkSession)
    parent = F.when(F.trim(F.col(parent_col)) != "", F.trim(F.col(parent_col)))
    links = nodes.select(F.col(id_col).alias("id"), parent.alias("parent"))
    ids = links.select(F.col("id").alias("_known"))
    links = (links.join(ids, F.col("parent") == F.col("_known"), "left")
             .select("id", F.when(F.col("_known").isNotNull(), F.col("parent")).alias("parent")))
    state = links.select("id", F.coalesce("parent", "id").alias("ptr"),
                         F.when(F.col("parent").isNotNull(), 1).otherwise(0).alias("depth")).checkpoint()
    for _ in range(max_rounds):
        hop = state.select(F.col("id").alias("_hid"), F.col("ptr").alias("_hptr"), F.col("depth").alias("_hdepth"))
        step = state.join(hop, F.col("ptr") == F.col("_hid"), "left")
        moved = F.col("_hptr") != F.col("ptr")
        nxt = step.select("id", F.when(moved, F.col("_hptr")).otherwise(F.col("ptr")).alias("ptr"),
                          (F.col("depth") + F.when(moved, F.col("_hdepth")).otherwise(0)).alias("depth"),
                          moved.alias("_moved")).checkpoint()
        state = nxt.drop("_moved")
        if nxt.filter("_moved").isEmpty():
            break
    else:
        raise RuntimeError("parent links did not settle; the hierarchy may contain a cycle")
    return state.select(F.col("id").alias(id_col), F.col("ptr").alias("root_id"), F.col("depth").cast("int").alias("depth"))
