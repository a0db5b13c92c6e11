"""A Merkle manifest of a dataset: one root, and for every row the proof that leads to it.

Each row is a leaf. The leaves of a source form a tree, and the roots of all
sources form the tree above. A tree's leaves are dealt out in aligned blocks,
and each block hashes its own part. Then the blocks exchange what they know in
a butterfly: in each round a block meets one block of every neighbouring part
of its run, swaps subtree roots and hashes their parent by itself. After the
last round every block holds the root and all upper proofs, so nothing has to
be handed down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpimart.operators.ordering import running_total
from kpimart.sources.workspace import stored

FANOUT = 3
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_STEP = "struct<left:string,right:string>"
_STEPS = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def leaf_digest(*columns: str) -> Column:
    """SHA-256 over the columns, each as its length in bytes and its value, so that no two rows look alike."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of `proof`; equal to the manifest's root if nothing has changed."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def _levels(leaves: list[str], tree_size: int, height: int) -> list[list[str]]:
    """The nodes of one block, level by level; a tree of one block ends at its root."""
    levels = [leaves]
    while len(levels[-1]) > 1 if tree_size <= FANOUT**height else len(levels) <= height:
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)])
    return levels


def _exchange(blocks: DataFrame) -> DataFrame:
    """Let the blocks of every tree meet round by round; `node` becomes the root and `proof` the steps up to it."""
    state = stored(blocks.withColumn("proof", F.array().cast(f"array<{_STEP}>")), "subtree-roots")
    most, width = state.agg(F.max("blocks_n")).first()[0] or 0, 1
    while width < most:
        run = FANOUT * width
        begin = F.col("block") - F.col("block") % run
        part = ((F.col("block") - begin) / width).cast("int")
        begins = F.filter(F.transform(F.array(*map(F.lit, range(FANOUT))), lambda p: F.struct(p.alias("part"), (begin + p * width).alias("at"))),
                          lambda p: p["at"] < F.col("blocks_n"))
        # The block at the same place in the other part, or the last one where that part is shorter.
        met = F.transform(begins, lambda p: F.struct(p["part"].alias("part"), F.least(p["at"] + F.col("block") % width, F.col("blocks_n") - 1).alias("block")))
        asked = state.where(F.col("blocks_n") > width).select("tree", F.col("block").alias("asks"), part.alias("own"), F.explode(met).alias("met"))
        told = asked.select("tree", "asks", "own", "met.*").join(state.select("tree", "block", "node"), ["tree", "block"])
        nodes = lambda keep: F.array_join(F.transform(F.filter("parts", keep), lambda p: p["node"]), "")
        parents = told.groupBy("tree", F.col("asks").alias("block"), "own").agg(F.sort_array(F.collect_list(F.struct("part", "node"))).alias("parts")).select(
            "tree", "block", F.sha2(nodes(lambda p: F.lit(True)), 256).alias("parent"),
            F.struct(nodes(lambda p: p["part"] < F.col("own")).alias("left"), nodes(lambda p: p["part"] > F.col("own")).alias("right")).alias("step"))
        state = stored(state.join(parents, ["tree", "block"], "left").select(
            "tree", "block", "blocks_n", F.coalesce("parent", "node").alias("node"),
            F.when(F.col("step").isNull(), F.col("proof")).otherwise(F.concat("proof", F.array("step"))).alias("proof")), "subtree-roots")
        width = run
    return state


def _trees(leaves: DataFrame, order: Sequence[str], height: int) -> tuple[DataFrame, DataFrame]:
    """Leaves (tree, leaf, ...) with their positions in `order` and blocks, and what each block knows in the end."""

    def block_root(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        size = rows["tree_size"][0].as_py()
        root = _levels(rows["leaf"].to_pylist(), size, height)[-1][0]
        blocks = -(-size // FANOUT**height)
        return pa.table({"tree": rows["tree"][:1], "block": rows["block"][:1], "blocks_n": pa.array([blocks], pa.int64()), "node": [root]})

    placed = running_total(leaves, order, by=["tree"], through="place", before="position", total="tree_size")
    placed = stored(placed.drop("place").withColumn("block", F.floor(F.col("position") / FANOUT**height)), "leaves")
    roots = placed.select("tree", "block", "position", "tree_size", "leaf").groupBy("tree", "block").applyInArrow(
        block_root, "tree string, block long, blocks_n long, node string")
    return placed, _exchange(roots)


def _proven(placed: DataFrame, blocks: DataFrame, keep: Sequence[str], height: int) -> DataFrame:
    """Each leaf with `keep`, and the columns `upper` (of its block) and `proof`."""
    upper = blocks.schema["upper"].dataType
    out = T.StructType([*[placed.schema[k] for k in keep], T.StructField("upper", upper),
                        T.StructField("proof", T._parse_datatype_string(f"array<{_STEP}>"))])

    def prove(rows: pa.Table, block: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        levels = _levels(rows["leaf"].to_pylist(), rows["tree_size"][0].as_py(), height)
        above, proofs = block["proof"][0].as_py(), []
        for at in range(rows.num_rows):
            steps = []
            for nodes in levels[:-1]:
                begin = at - at % FANOUT
                steps.append({"left": "".join(nodes[begin:at]), "right": "".join(nodes[at + 1:begin + FANOUT])})
                at //= FANOUT
            proofs.append(steps + above)
        same = block["upper"].combine_chunks().take(pa.array([0] * rows.num_rows))
        return pa.table([*[rows[k] for k in keep], same, pa.array(proofs, _STEPS)], names=[*keep, "upper", "proof"])

    return placed.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(prove, out)


def merkle_manifest(
    docs: DataFrame, *, columns: Sequence[str] = LEAF_COLUMNS, carry: Sequence[str] = (), block_levels: int = 7,
) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof) for every row, and the columns named in `carry`.

    docs: the leaf's `columns`, with doc_id and source among them; others are
    ignored. `subroot` is the root of the row's source, `root` that of the
    dataset. `proof` names the siblings to the left and right, level by level.
    block_levels: how many levels a block hashes by itself; it holds up to
    FANOUT ** block_levels leaves.

    Within a source, leaves ascend by doc_id (null first) and then by digest, so
    repeated rows have a place each. Rows without a source form a tree of their
    own. An empty table has no root and gives no rows.
    """
    # A text that sorts like the source, with null before all.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = stored(docs.select(tree.alias("tree"), "doc_id", leaf_digest(*columns).alias("leaf"), *carry), "leaves")
    placed, blocks = _trees(leaves, ["doc_id", "leaf"], block_levels)
    subroots = blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("member"), F.col("node").alias("leaf"))
    tops, top = _trees(subroots, ["member"], block_levels)
    tops = _proven(tops, top.select("tree", "block", F.col("node").alias("upper"), "proof"), ["member"], block_levels)
    known = blocks.join(tops.select(F.col("member").alias("tree"), F.col("upper").alias("root"), F.col("proof").alias("top")), "tree").select(
        "tree", "block", F.struct(F.col("node").alias("subroot"), "root").alias("upper"), F.concat("proof", "top").alias("proof"))
    return _proven(placed, known, ["doc_id", "leaf", *carry], block_levels).select("doc_id", "leaf", "upper.subroot", "upper.root", "proof", *carry)
