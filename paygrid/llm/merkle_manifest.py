"""Merkle manifest of a dataset: one digest for the whole, and a short proof for every row.

Rows are the leaves of one tree for each group, and the groups' roots are the
leaves of a last tree. Every node above the leaves is the digest of up to
``FANOUT`` consecutive nodes below it.

Both passes over a tree are time-forward sweeps. Nodes have labels, and a queue
ordered by label carries messages between them: going up, every node sends its
digest to its parent; going down, in reverse order, every parent sends its
children the rest of their proofs. Inside a block of consecutive leaves the
queue is a heap. Between blocks the messages are rows of a table that Spark
sorts by label, so no task holds more than one block, whatever a tree's size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paygrid.llm.text import stored, text_column

FANOUT = 8
BLOCK_LEVELS = 4

NODE = "tree string, at long, digest string, size long"
PROOF = "steps array<struct<before:string,after:string>>, roots array<string>"


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def row_digest(values: Sequence[Column]) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and the value as text; a null is a dash."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def height(size: int, levels: int) -> int:
    """Levels above ``size`` nodes until one is left, or the ``levels`` of a block if those are fewer."""
    return next((h for h in range(levels) if FANOUT**h >= size), levels)


def sweep_up(leaves: Sequence[str], top: int) -> dict[tuple[int, int], str]:
    """The digest of every node of a block by its label, which is its level and its place in the level."""
    done = {(0, i): d for i, d in enumerate(leaves)}
    queue = [((1, i // FANOUT), i, d) for i, d in enumerate(leaves)] if top else []  # in label order, so already a heap
    while queue:
        label, children = queue[0][0], []
        while queue and queue[0][0] == label:
            children.append(heappop(queue)[2])
        done[label] = hashlib.sha256("".join(children).encode()).hexdigest()
        if label[0] < top:
            heappush(queue, ((label[0] + 1, label[1] // FANOUT), label[1], done[label]))
    return done


def sweep_down(done: dict[tuple[int, int], str], top: int, above: list[dict]) -> list[list[dict]]:
    """The proof of every leaf of a block: the neighbours of each node on its way up, then those above the block."""
    queue, proofs = [(-top, 0, above)], []
    while queue:
        level, index, steps = heappop(queue)
        level, first = -level, -index * FANOUT
        if level == 0:
            proofs.append(steps)
            continue
        run = [done[level - 1, i] for i in range(first, first + FANOUT) if (level - 1, i) in done]
        for i in range(len(run)):
            heappush(queue, (1 - level, -(first + i), [{"before": "".join(run[:i]), "after": "".join(run[i + 1 :])}, *steps]))
    return proofs[::-1]


def placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Nodes with ``at``, their place in their tree by ``order``, and ``size``, the number of nodes in the tree."""
    schema = StructType([*nodes.schema, *StructType.fromDDL("part int, place long")])
    names = schema.fieldNames()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, tree, n = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            places = []
            for name in batch["tree"].to_pylist():
                tree, n = name, n + 1 if name == tree else 0
                places.append(n)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([part] * len(places), pa.int32()), pa.array(places, pa.int64())], names=names)

    rows = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).mapInArrow(count, schema), "nodes")
    tree = Window.partitionBy("tree")
    parts = rows.groupBy("tree", "part").agg(F.count("*").alias("n"))  # a row for each sorting task that holds part of a tree
    before = parts.select("tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("before"), F.sum("n").over(tree).alias("size"))
    return rows.join(before, ["tree", "part"]).withColumn("at", F.col("before") + F.col("place")).drop("part", "place", "before")


def block(levels: int) -> Column:
    return F.floor(F.col("at") / FANOUT**levels).alias("block")


def layers_of(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """``leaves``, then the roots of their blocks, and so on; the last layer holds one root for each tree."""
    schema = to_arrow_schema(StructType.fromDDL(NODE))

    def root(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("at")
        tree, at, size = (nodes[c][0].as_py() for c in ("tree", "at", "size"))
        top, block_size = height(size, levels), FANOUT**levels
        return pa.Table.from_pylist([{"tree": tree, "at": at // block_size, "digest": sweep_up(nodes["digest"].to_pylist(), top)[top, 0],
                                      "size": -(-size // block_size)}], schema)

    layers = [leaves]
    while True:
        layers.append(stored(layers[-1].select("tree", "at", "digest", "size").groupBy("tree", block(levels)).applyInArrow(root, NODE), "layer"))
        if (layers[-1].agg(F.max("size")).first()[0] or 1) == 1:
            return layers


def handed_down(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with their proofs, each block given those of its root by ``above``."""
    schema = StructType([*nodes.schema, *StructType.fromDDL(PROOF)])
    kinds = to_arrow_schema(schema)

    def prove(nodes: pa.Table, message: pa.Table) -> pa.Table:
        nodes, top = nodes.sort_by("at"), height(nodes["size"][0].as_py(), levels)
        steps = sweep_down(sweep_up(nodes["digest"].to_pylist(), top), top, message["steps"][0].as_py())
        made = (pa.array(steps, kinds.field("steps").type), pa.array(message["roots"].to_pylist() * len(steps), kinds.field("roots").type))
        return pa.Table.from_arrays([*nodes.columns, *made], schema=kinds)

    messages = above.select("tree", "at", "steps", "roots").groupBy("tree", "at")
    return nodes.groupBy("tree", block(levels)).cogroup(messages).applyInArrow(prove, schema)


def proofs_of(layers: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The leaves with their proofs; ``above`` holds what follows above each tree's root."""
    for nodes in layers[-2::-1]:
        above = handed_down(nodes, above, levels)
    return above


def with_proofs(rows: DataFrame, leaf: str, group: str, order: str, levels: int = BLOCK_LEVELS) -> DataFrame:
    """``rows`` as column ``row`` (a struct of all columns), with ``subroot``, ``root`` and the proof ``steps``.

    ``leaf`` names the column of row digests, ``group`` the column that divides
    the rows into trees (null is a group of its own and comes first, the others
    by their bytes) and ``order`` the column that orders a tree's leaves (null
    first). Rows equal in ``order`` follow by digest, so the result doesn't
    depend on how the table is stored. A tree of one row is that row's digest.
    No rows give no rows. A task holds the nodes of ``levels`` levels at once.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # sorts a null before every text
    nodes = rows.select(F.struct("*").alias("row"), name.alias("tree"), F.col(leaf).alias("digest"), F.col(order).alias("key"))
    trees = layers_of(placed(stored(nodes, "leaves"), "key", "digest"), levels)  # stored, as sorting by range reads its input twice
    subroots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    top = layers_of(placed(subroots, "name"), levels)
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    proven = proofs_of(top, top[-1].select("tree", "at", nothing.alias("steps"), F.array("digest").alias("roots")), levels)
    above = proven.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "steps", F.concat(F.array("digest"), "roots").alias("roots"))
    return proofs_of(trees, stored(above, "subroots"), levels).select("row", F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "steps")


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to by its proof."""
    return F.aggregate(steps, leaf, lambda d, s: digest(F.concat(s["before"], d, s["after"])))


def proof_digest(steps: Column) -> Column:
    """One digest for all neighbours of a proof, from the leaf's level up and left to right."""
    return digest(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""))


def tamper_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's digests and proof, and whether the proof still holds after every third text lost its capitals."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    values = lambda text: [F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text]
    picked = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    small = text_column(lambda text: (text and text.lower(),), "text string", F.when(picked, F.col("text")))["text"]  # bytes.lower changes A-Z only
    changed = F.when(picked, row_digest(values(small)))
    leaves = documents.select("doc_id", "lang", row_digest(values(F.col("text"))).alias("leaf"), changed.alias("changed"))
    proven = with_proofs(leaves, "leaf", "lang", "doc_id").withColumn("folded_root", folded(F.coalesce("row.changed", "row.leaf"), F.col("steps")))
    return proven.select("row.doc_id", "row.leaf", "subroot", "root", proof_digest(F.col("steps")).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
