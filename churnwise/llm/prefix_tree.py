"""The tree of common beginnings of conversations, with what sharing them saves.

Every distinct sequence of first turns is a node; longer sequences hang below the
shorter ones they start with.  Totals over subtrees come from an Euler tour, which
enters and leaves each node once: what lies between the two is the subtree.  The
tour is a linked list over all nodes, summed in the cluster, so neither the depth
of the tree nor a node with very many children is a bottleneck.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.ranking import global_rank
from churnwise.functions.skew import keyed_join
from churnwise.llm.list_ranking import sums_to_end
from churnwise.session import materialize


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` in order, each reduced to a digest
    of role and text, ``content``, and the UTF-8 bytes of the text, ``cost``.

    ``conversations`` has one row per turn with ``conv_id``, ``turn``, ``role`` and
    ``text``.  A NULL ``turn`` comes first; equal ones stand in a fixed order.  NULL
    roles and texts count as empty ones.
    """
    text = F.coalesce("text", F.lit(""))
    content = F.unhex(F.md5(F.concat(F.md5(F.coalesce("role", F.lit(""))), text)))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", content.alias("content"), F.octet_length(text).cast("long").alias("cost"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return turns.select("conv_id", F.transform("turns", lambda t: F.struct(t["content"].alias("content"), t["cost"].alias("cost"))).alias("turns"))


@dataclass(frozen=True)
class PrefixTree:
    """``nodes`` has one row per node (see ``prefix_tree``), ``ends`` the ``node`` at
    which each ``conv_id`` ends."""

    nodes: DataFrame
    ends: DataFrame


def prefix_tree(conversations: DataFrame) -> PrefixTree:
    """The prefix tree of ``conversations``: ``conv_id`` and ``turns``, an array of
    ``content``, which tells turns apart, and ``cost``.

    Per ``node``, a digest of its turns: ``depth``, their number; ``n_convs``, the
    conversations that start with them, and ``conv_id``, the smallest of these;
    ``parent_conv_id``, that of the node above, NULL for the root; ``n_children``; and
    over its subtree, itself included, ``n_nodes``, ``n_leaves`` and ``saved``, the cost
    of all last turns that need not be repeated.  Conversations without turns (also
    NULL) end at the root.  Rows that repeat a ``conv_id`` count each.  Without
    conversations there are no nodes.
    """
    start = F.array(F.struct(F.lit(b"").alias("content"), F.lit(0).cast("long").alias("cost")))
    turns = F.coalesce("turns", F.array().cast("array<struct<content:binary,cost:bigint>>"))
    rows = conversations.select("conv_id", F.monotonically_increasing_id().alias("row"), turns.alias("turns"))
    numbered = rows.select("conv_id", "row", F.size("turns").alias("last"), F.posexplode(F.concat(start, "turns")).alias("depth", "turn"))
    # The first turns are told by two running sums of digests of each turn and its place.
    so_far = Window.partitionBy("conv_id", "row").orderBy("depth")
    sums = [F.sum(F.xxhash64(F.lit(i), "depth", "turn.content").cast("decimal(20,0)")).over(so_far) for i in (1, 2)]
    prefixes = numbered.select("conv_id", "row", "depth", "last", "turn.cost", F.md5(F.concat_ws(" ", "depth", *sums)).alias("node"))
    prefixes = materialize(prefixes.withColumn("parent", F.lag("node").over(so_far)))

    nodes = prefixes.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.max("cost").alias("cost"), F.count("*").alias("n_convs")
    )
    # Numbered so that the children of a node follow each other.
    nodes = global_rank(nodes, F.asc("parent"), F.asc("node"), name="number")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.min("number").alias("first"), F.max("number").alias("last"), F.count("*").alias("n_children")
    )
    nodes = materialize(nodes.join(children, "node", "left").fillna(0, ["n_children"]).withColumn("cost", (F.col("n_convs") - 1) * F.col("cost")))

    totals = _subtree_totals(nodes)
    placed = nodes.join(totals, "number")
    above = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = keyed_join(placed, above, "parent", "left").select(
        "node", "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_nodes", "n_leaves", "saved"
    )
    return PrefixTree(found, prefixes.where("depth = last").select("conv_id", "node"))


def _subtree_totals(nodes: DataFrame) -> DataFrame:
    """Number of nodes, leaves and summed cost below each ``number``, itself included.

    Node ``v`` is entered on arc ``2 v`` and left on arc ``2 v + 1``.  From the entry the
    tour goes to the first child or back; from the exit to the next sibling or, after
    the last one, to the parent's exit.
    """
    enter, leave = F.col("number") * 2, F.col("number") * 2 + 1
    leaf = F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    entries = nodes.select(enter.alias("id"), F.coalesce(F.col("first") * 2, leave).alias("next"), one.alias("n_nodes"), leaf.alias("n_leaves"), F.col("cost").alias("saved"))
    upwards = nodes.where("n_children > 0").select((F.col("last") * 2 + 1).alias("id"), leave.alias("up"))
    exits = nodes.select(leave.alias("id"), F.when(F.col("parent").isNotNull(), enter + 2).alias("next")).join(upwards, "id", "left")
    exits = exits.select("id", F.coalesce("up", "next").alias("next"), none.alias("n_nodes"), none.alias("n_leaves"), none.alias("saved"))
    weights = ["n_nodes", "n_leaves", "saved"]
    sums = sums_to_end(entries.unionByName(exits), weights)
    between = lambda w: F.sum(F.when(F.col("id") % 2 == 0, F.col(w)).otherwise(-F.col(w))).alias(w)
    return sums.groupBy(F.shiftright("id", 1).alias("number")).agg(*map(between, weights))
