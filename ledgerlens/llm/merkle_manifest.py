"""A Merkle tree over the rows of a dataset, with a proof for each row.

Rows of one part (a language, say) form a tree of their own, and the roots of the
parts form one more tree, whose root stands for the whole dataset.  A node is the
hash of its children, ``FAN`` consecutive nodes of the level below.

The tree is worked out by time-forward processing.  Nodes are labelled by level
and place, so that children come before their parents.  Each node's digest is put
into a priority queue under the label of its parent; whoever takes the lowest label
out finds the digests of all its children there.  Then the labels are swept in
reverse: each node sends the rest of the proof, from itself up to the root, to its
children, which put their siblings in front.

Beyond a task, Spark's shuffle is that queue: a task takes a stretch of nodes that
have a common ancestor ``LEVELS`` levels up, and the digests of these ancestors are
the rows of the next, much shorter pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm.ranks import ranked
from ledgerlens.session import materialize

#: Children of a node.
FAN = 8
#: Levels that one pass works out, over stretches of FAN ** LEVELS nodes.
LEVELS = 4

#: The siblings before and after a node, level by level; joined digests of 64 hexadecimal digits.
PROOF = "array<struct<before:string,after:string>>"


def leaf_digest(*fields: Column) -> Column:
    """The digest of a row: each field is ``-`` for null, else its UTF-8 length, a colon and the value."""
    values = (field.cast("string") for field in fields)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def folded(digest: Column, proof: Column) -> Column:
    """The root that ``digest`` leads to with the siblings in ``proof``."""
    return F.aggregate(proof, digest, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def sweep_up(digests: list[str], levels: int) -> list[tuple[int, int, list[str]]]:
    """(level, place, digests of the children) for each node above ``digests``, in the order of labels."""
    queue = [(1, place // FAN, place, digest) for place, digest in enumerate(digests)] if levels else []
    heapify(queue)
    nodes = []
    while queue:
        level, place = queue[0][:2]
        children = []
        while queue and queue[0][:2] == (level, place):
            children.append(heappop(queue)[3])
        nodes.append((level, place, children))
        if level < levels:
            heappush(queue, (level + 1, place // FAN, place, _digest(children)))
    return nodes


def sweep_down(nodes: list[tuple[int, int, list[str]]], rest: list) -> Iterator[tuple[int, list]]:
    """(place, proof) for each digest that ``sweep_up`` was given, from the last place to the first; ``rest`` is the top's own proof."""
    queue = [(-level, -place, rest) for level, place, _ in nodes[-1:]]
    for _, _, children in reversed(nodes):
        level, place, rest = heappop(queue)  # sent by the parent under this node's label
        for at in reversed(range(len(children))):
            proof = [{"before": "".join(children[:at]), "after": "".join(children[at + 1:])}, *rest]
            if level < -1:
                heappush(queue, (level + 1, place * FAN - at, proof))
            else:
                yield at - place * FAN, proof


def _digest(children: list[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def _levels(nodes: int) -> int:
    """Levels above ``nodes`` nodes within a stretch: all there are, or LEVELS."""
    levels = 0
    while nodes > 1 and levels < LEVELS:
        nodes, levels = -(-nodes // FAN), levels + 1
    return levels


def _up(own: pa.Table) -> pa.Table:
    """The common ancestor of a stretch, as a node of the next pass."""
    own, size = own.sort_by("place"), own["size"][0].as_py()
    nodes = sweep_up(own["digest"].to_pylist(), _levels(size))
    top = _digest(nodes[-1][2]) if nodes else own["digest"][0].as_py()
    return pa.table({"tree": own["tree"][:1], "place": own["stretch"][:1], "size": [-(-size // FAN ** LEVELS)], "digest": [top]})


def _down(own: pa.Table, ancestor: pa.Table) -> pa.Table:
    """The nodes of a stretch with their proofs; other columns come from the ancestor."""
    own, rest = own.sort_by("place"), ancestor["proof"][0].as_py()
    proofs = [rest] * len(own)
    for place, proof in sweep_down(sweep_up(own["digest"].to_pylist(), _levels(own["size"][0].as_py())), rest):
        proofs[place] = proof
    found = own.drop_columns(["size", "digest", "stretch"]).append_column("proof", pa.array(proofs, ancestor.schema.field("proof").type))
    for name in ancestor.column_names:
        if name not in found.column_names:
            found = found.append_column(name, ancestor[name].take(pa.array([0] * len(own))))
    return found


def _sweep_up(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` (tree, place, size of the tree, digest), then the ancestors of their stretches, and so on up to one node for each tree."""
    stretch = F.expr(f"place div {FAN ** LEVELS}").alias("stretch")
    passes = [nodes]
    while len(passes) == 1 or not passes[-1].where("size > 1").isEmpty():
        passes[-1] = passes[-1].select("*", stretch)
        passes.append(materialize(passes[-1].groupBy("tree", "stretch").applyInArrow(_up, "tree string, place long, size long, digest string")))
    return passes


def _sweep_down(passes: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The first of ``passes`` with ``proof`` and the other columns of ``tops``, which has a row for each tree."""
    found = tops.withColumn("place", F.lit(0).cast("long"))
    for nodes in reversed(passes):
        kept = [f for f in nodes.schema if f.name not in ("size", "digest", "stretch")]
        sent = [f for f in found.schema if f.name not in {"proof", *(x.name for x in kept)}]
        schema = StructType([*kept, found.schema["proof"], *sent])
        found = nodes.groupBy("tree", "stretch").cogroup(found.groupBy("tree", "place")).applyInArrow(_down, schema)
    return found


def merkle_manifest(leaves: DataFrame, part: str = "lang", key: str = "doc_id", digest: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot`` of their part's tree, ``root`` of the dataset and ``proof``, the siblings on the way there.

    In each part, leaves stand in the order of ``key``, null first, and the parts in
    the order of their names as UTF-8 bytes, null first; null is a part like any
    other.  A part with one leaf has that leaf's digest as its root.  Leaves with the
    same key are ordered by digest.  ``digest`` mustn't be null.  An empty table gives
    an empty result.  Columns called ``subroot``, ``root`` and ``proof`` are replaced.
    """
    kept = [name for name in leaves.columns if name not in ("subroot", "root", "proof")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))  # not null, in the same order
    rows = materialize(leaves.select(F.struct(*kept).alias("leaf"), tree.alias("tree"), F.col(key).alias("key"), F.col(digest).alias("digest")))
    numbered = {"rank": "place", "ranked_rows": "size"}
    *passes, subroots = _sweep_up(ranked(rows, ["key", "digest"], within="tree").drop("key").withColumnsRenamed(numbered))
    parts = ranked(subroots.select(F.col("tree").alias("part"), "digest", F.col("digest").alias("subroot")), ["part"])
    *upper, top = _sweep_up(parts.withColumnsRenamed(numbered).withColumn("tree", F.lit("")))
    parts = _sweep_down(upper, top.select("tree", F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof")))
    found = _sweep_down(passes, parts.select(F.col("part").alias("tree"), "subroot", "root", "proof"))
    return found.select("leaf.*", "subroot", "root", "proof")
