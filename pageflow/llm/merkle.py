"""A Merkle manifest of a table: one root digest for all rows, and for each row a proof that it belongs to it.

Rows of one group (a language, say) are leaves in order; every ``FANOUT`` consecutive
nodes become the digest of their digests until one is left, the group's subroot. The
subroots, ordered by group, become the root in the same way.

Each level is one aggregate: conditional aggregates spread the children of a parent
into ``FANOUT`` slot columns. All slots together give the parent's digest, and all
but a child's own slot are its siblings. Positions come from a range shuffle and the
counts of its partitions, so no group is ever sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageflow.llm.tables import stored

FANOUT = 8
SLOTS = [f"slot{k}" for k in range(FANOUT)]


def digest(*texts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the texts, joined."""
    return F.sha2(F.concat(*texts), 256)


def leaf_digest(*values: Column) -> Column:
    """The digest of a row's values: each as byte count, colon and text, or ``-`` if NULL, so that no two rows read alike."""
    texts = [value.cast("string") for value in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _ordered(leaves: DataFrame) -> tuple[DataFrame, int, int]:
    """``leaves`` (key, id, node) as nodes (tree, at, size, node), with the largest size and the number of trees.

    ``tree`` numbers the groups by key, NULL first, and ``at`` the leaves of each by id.
    """
    order = ["key", "id", "node"]
    ranged = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    # The number holds the partition in its upper bits and the row within it in the lower 33.
    placed = stored(ranged.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33)), "ordered-leaves")

    # One row for each group in each partition.
    spans = placed.groupBy("part", "key").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    group = Window.partitionBy("key")
    before = F.coalesce(F.sum("n").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    spans = stored(
        spans.select(
            F.col("part").alias("span_part"),
            F.col("key").alias("span_key"),
            (before - F.col("first")).alias("shift"),
            F.sum("n").over(group).alias("size"),
            (F.dense_rank().over(Window.orderBy("key")) - 1).cast("bigint").alias("tree"),
        ),
        "leaf-spans",
    )
    largest, trees = spans.agg(F.max("size"), F.max("tree") + 1).first()
    met = placed.join(spans, (F.col("part") == F.col("span_part")) & F.col("key").eqNullSafe(F.col("span_key")))
    return met.select("tree", (F.col("row") + F.col("shift")).alias("at"), "size", "node"), largest or 0, trees or 0


def _raised(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """The levels of the trees over ``nodes`` from the lowest up, with the children of each parent in slots, and the top nodes.

    The only node of a tree stands for itself on every further level.
    """
    levels: list[DataFrame] = []
    while largest > 1 or not levels:
        own = F.col("at") % FANOUT
        slots = [F.first(F.when(own == k, F.col("node")), ignorenulls=True).alias(slot) for k, slot in enumerate(SLOTS)]
        runs = nodes.groupBy("tree", F.expr(f"at div {FANOUT}").alias("at")).agg(F.first("size").alias("size"), *slots)
        levels.append(stored(runs, "manifest-level"))
        joined = digest(*[F.coalesce(F.col(f"{slot}.digest"), F.lit("")) for slot in SLOTS])
        value = F.when(F.col("size") == 1, F.col("slot0.digest")).otherwise(joined)
        size = F.expr(f"(size + {FANOUT - 1}) div {FANOUT}").alias("size")
        nodes = levels[-1].select("tree", "at", size, F.struct(value.alias("digest")).alias("node"))
        largest = -(-largest // FANOUT)
    return levels, nodes


def _lowered(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Hand the columns of the top nodes ``tops`` (tree, at, proof, ...) down to the lowest, each step adding the siblings passed."""
    carried = [c for c in tops.columns if c not in ("tree", "at", "proof")]
    for level in reversed(levels):
        digests = F.array(*[F.col(f"{slot}.digest") for slot in SLOTS])
        met = level.join(tops, ["tree", "at"]).withColumn("digests", digests)
        child = met.select("*", F.posexplode(F.array(*SLOTS)).alias("own", "node")).where("node IS NOT NULL")
        left = F.array_join(F.slice("digests", F.lit(1), F.col("own")), "")
        right = F.array_join(F.slice("digests", F.col("own") + 2, F.lit(FANOUT)), "")
        longer = F.concat(F.array(F.struct(left.alias("left"), right.alias("right"))), F.col("proof"))
        proof = F.when(F.col("size") == 1, F.col("proof")).otherwise(longer).alias("proof")
        tops = child.select("tree", (F.col("at") * FANOUT + F.col("own")).alias("at"), "node", proof, *carried)
        if level is not levels[0]:
            tops = tops.drop("node")
    return tops


NO_PROOF = "CAST(array() AS array<struct<left: string, right: string>>) AS proof"


def merkle_manifest(rows: DataFrame, leaf: Column, id_col: str = "doc_id", group_col: str = "lang", keep: Sequence[str] = ()) -> DataFrame:
    """Each row's (id_col, leaf, subroot, root, proof) and the columns ``keep``.

    ``leaf`` is the row's digest. Leaves stand in order of ``id_col`` (NULL first; equal
    ids by digest) within each ``group_col``, of which NULL is one. ``proof`` lists from
    the leaf up the digests left and right of its own at each level; see
    :func:`folded_root`. Repeated rows are leaves of their own. An empty table has no rows here.
    """
    kept = F.struct(*[F.col(c) for c in keep]) if keep else F.lit(None)
    node = F.struct(leaf.alias("digest"), F.col(id_col).alias("id"), kept.alias("kept"))
    leaves = rows.select(F.col(group_col).alias("key"), F.col(id_col).alias("id"), node.alias("node"))
    nodes, largest, trees = _ordered(leaves)
    levels, subroots = _raised(nodes, largest)

    groups = subroots.select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("at"), F.lit(trees).cast("bigint").alias("size"), "node")
    upper, root = _raised(groups, trees)
    found = _lowered(upper, root.select("tree", "at", F.col("node.digest").alias("root"), F.expr(NO_PROOF)))
    found = found.select(F.col("at").alias("tree"), F.lit(0).cast("bigint").alias("at"), F.col("node.digest").alias("subroot"), "root", "proof")
    found = _lowered(levels, found)
    return found.select(
        F.col("node.id").alias(id_col), F.col("node.digest").alias("leaf"), "subroot", "root", "proof", *[F.col(f"node.kept.{c}").alias(c) for c in keep]
    )


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and a proof lead to; a row is unchanged if that is the manifest's root."""
    return F.aggregate(proof, leaf, lambda below, step: digest(step["left"], below, step["right"]))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings in a proof, from the leaf up and left to right."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""))
