"""Compute roots, depths and the main line of forests whose node ids follow creation order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lit,
    row_number,
    shiftright,
    struct,
    when,
)

from gleanery.operators.joins import lookup
from gleanery.workspace import (
    checkpointed,
    materialize_and_count,
    loop_state,
    materialize_as_parquet,
)


def _assign_chains(nodes: DataFrame, block_bits: int) -> DataFrame:
    """Add `chain`, the first node of each node's chain, and the node's `offset` within it.

    A chain is a run of consecutive nodes, each a child of the previous one. It stays within one
    block of ids, which bounds the window partition size however large a forest is.
    """
    block_window = Window.partitionBy("forest", "_block").orderBy("node")
    continues_chain = lag("node").over(block_window) == col("parent")
    numbered = nodes.withColumn("_block", shiftright("node", block_bits)).withColumns(
        {
            "_place": row_number().over(block_window),
            "_starts": ~coalesce(continues_chain, lit(False)),
        }
    )

    def get_chain_start(column: str):
        return F.max(when(col("_starts"), col(column))).over(block_window)

    offset = (col("_place") - get_chain_start("_place")).cast("bigint")
    return numbered.select(
        *nodes.columns, get_chain_start("node").alias("chain"), offset.alias("offset")
    )


def _init_jump_pointers(chained_nodes: DataFrame, latest_nodes: DataFrame) -> DataFrame:
    """Return one row per chain with its parent chain, `above`, and the `distance` to its start."""
    parents = chained_nodes.select("forest", "node", "chain", col("offset") + 1).toDF(
        "forest", "parent", "above", "distance"
    )
    chain_starts = chained_nodes.filter(col("offset") == 0).withColumn(
        "parent", when(col("parent") < col("node"), col("parent"))
    )
    joined = lookup(
        lookup(chain_starts, parents, ["forest", "parent"]), latest_nodes, ["chain"]
    )
    return joined.select(
        "chain",
        "parent",
        col("above").alias("parent_chain"),
        coalesce("above", "chain").alias("above"),
        coalesce("distance", lit(0)).alias("distance"),
        col("above").isNull().alias("at_root"),
        col("last_on_line").isNotNull().alias("on_line"),
    )


def _double_jump_pointers(pointers: DataFrame) -> DataFrame:
    """Run one pointer-doubling step, propagating `on_line` to each chain's previous target."""
    targets = pointers.select("chain", struct("above", "distance", "at_root")).toDF(
        "above", "_next"
    )
    advanced = lookup(pointers.filter(~col("at_root")), targets, ["above"]).withColumns(
        {
            "above": col("_next.above"),
            "distance": col("distance") + col("_next.distance"),
            "at_root": col("_next.at_root"),
        }
    )
    main_line_flags = (
        pointers.filter("on_line")
        .select("above", "on_line")
        .toDF("chain", "_marked")
        .distinct()
    )
    flagged = lookup(
        advanced.drop("_next").unionByName(pointers.filter("at_root")),
        main_line_flags,
        ["chain"],
    )
    return flagged.withColumn("on_line", coalesce("_marked", "on_line")).drop("_marked")


def trace_ancestry(nodes: DataFrame, block_bits: int = 16) -> DataFrame:
    """Add each node's `root`, its `depth`, and an `on_line` flag for nodes on the main line.

    The main line is the path from a forest's highest node id to its root. A parent is valid only
    if it has a lower id in the same forest. Chains are first contracted to one row each and then
    traversed by pointer doubling, so the number of iterations is logarithmic in the number of
    branch points on the longest path.

    Args:
        nodes: rows with a `forest`, a `node` that is unique across all forests, and its `parent`.
    """
    chained_nodes = checkpointed(_assign_chains(nodes, block_bits))
    latest_nodes = chained_nodes.groupBy("forest").agg(F.max("chain"), F.max("node"))
    latest_nodes = latest_nodes.drop("forest").toDF("chain", "last_on_line")
    with loop_state() as store:
        pointers, num_active = materialize_and_count(
            store, _init_jump_pointers(chained_nodes, latest_nodes), ~col("at_root")
        )
        while num_active:
            pointers, num_active = materialize_and_count(
                store, _double_jump_pointers(pointers), ~col("at_root")
            )

        # A chain's last main-line node is the one that the next main-line chain branches from.
        branches = pointers.filter(col("on_line") & col("parent_chain").isNotNull())
        main_line = latest_nodes.union(branches.select("parent_chain", "parent"))
        chains = materialize_as_parquet(
            lookup(pointers.select("chain", "above", "distance"), main_line, ["chain"])
        )
    return lookup(chained_nodes, chains, ["chain"]).select(
        *nodes.columns,
        col("above").alias("root"),
        (col("distance") + col("offset")).alias("depth"),
        coalesce(col("node") <= col("last_on_line"), lit(False)).alias("on_line"),
    )
