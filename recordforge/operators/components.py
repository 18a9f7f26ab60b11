"""Connected components of a record graph, as iterated joins.

Labels start as the vertex's own id. Each round every vertex takes the
smallest label among itself and its neighbours, then jumps to the label of
its label (pointer jumping), which shortens long chains quickly. Labels are
written out every round, so the plan stays small and a lost executor costs
one round, not the whole history. The loop stops when no label changes and
raises an error at the iteration limit, never returning an unsettled result.

Where edges seldom leave a place, the edges of a place meet in one task first,
which connects them in portions of fixed size. Rounds are then needed only for
components that lie in several portions.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordforge.session import lineage_cut


EDGES_AT_ONCE = 1 << 20


class GroupingDidNotSettle(RuntimeError):
    """Raised when labels still change after the iteration limit."""


def connected_components(vertices: DataFrame, edges: DataFrame, max_iter: int = 60) -> DataFrame:
    """Label every vertex ``id`` with the smallest id of its component.

    ``vertices`` has a BIGINT ``id`` column; ``edges`` has ``src`` and ``dst``
    (direction and repeats do not matter). Returns ``id, label``. Only
    vertices that touch an edge take part in the rounds; every other vertex
    is its own component and is labelled in one final join.
    """
    e = edges.select("src", "dst").filter(F.col("src") != F.col("dst"))
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    both = lineage_cut(both, "cc_edges")
    touched = both.select(F.col("src").alias("id")).distinct()
    settled = _propagate(both, lineage_cut(touched.withColumn("label", F.col("id")), "cc_labels"), max_iter)
    return vertices.select("id").distinct().join(settled, "id", "left").select(
        "id", F.coalesce(F.col("label"), F.col("id")).alias("label"))


def _propagate(both: DataFrame, labels: DataFrame, max_iter: int) -> DataFrame:
    for _ in range(max_iter):
        nbr = (both.join(labels.withColumnRenamed("id", "src"), "src")
               .groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("nbr")))
        stepped = labels.join(nbr, "id", "left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("nbr"), F.col("label"))).alias("label"), F.col("label").alias("before"))
        parent = stepped.select(F.col("id").alias("label"), F.col("label").alias("grand"))
        jumped = stepped.join(parent, "label", "left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("grand"), F.col("label"))).alias("label"), "before")
        jumped = lineage_cut(jumped.select("id", "label", (F.col("label") != F.col("before")).alias("moved")), "cc_labels")
        labels = jumped.select("id", "label")
        if jumped.filter("moved").isEmpty():
            return labels
    raise GroupingDidNotSettle(f"component labels still changing after {max_iter} rounds")


def _numbered(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The rank of each id among the different ones, and where each different id stands first."""
    fields = ids.flatten() if pa.types.is_struct(ids.type) else [ids]
    names = [str(i) for i in range(len(fields))]
    order = pc.sort_indices(pa.table(fields, names), sort_keys=[(n, "ascending") for n in names], null_placement="at_start")
    new = np.zeros(len(ids), bool)
    new[:1] = True
    for field in fields:
        one, other = field.take(order[1:]), field.take(order[:-1])
        differs = pc.coalesce(pc.not_equal(one, other), pc.xor(one.is_null(), other.is_null()))
        new[1:] |= differs.to_numpy(zero_copy_only=False)
    order = order.to_numpy()
    ranks = np.empty(len(ids), np.int64)
    ranks[order] = np.cumsum(new) - 1
    return ranks, order[new]


def _smallest_connected(n: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The smallest vertex that each of ``n`` vertices is connected with."""
    parents = np.arange(n)
    while len(one):
        a, b = parents[one], parents[other]
        apart = a != b
        one, other, a, b = one[apart], other[apart], a[apart], b[apart]
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while (parents[parents] != parents).any():
            parents = parents[parents]
    return parents


def _portions(batches):
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= EDGES_AT_ONCE:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def _connect_portions(batches):
    """``id, root`` for every vertex of each portion of edges, ``root`` being the smallest id it is connected with there."""
    for edges in _portions(batches):
        ids = pa.concat_arrays([*edges.column("src").chunks, *edges.column("dst").chunks])
        ranks, first = _numbered(ids)
        roots = _smallest_connected(len(first), ranks[:edges.num_rows], ranks[edges.num_rows:])
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(first)), ids.take(pa.array(first[roots]))], ["id", "root"])


# Ship this module's functions by value so Python workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def components_by_place(vertices: DataFrame, edges: DataFrame, place_cols, max_iter: int = 60) -> DataFrame:
    """The result of :func:`connected_components` for edges that seldom connect vertices of different places.

    ``place_cols`` of ``edges`` only decide which edges meet in a task; any values give the same result.
    """
    labels = labels_by_place(edges, place_cols, max_iter)
    return vertices.select("id").distinct().join(labels, "id", "left").select(
        "id", F.coalesce(F.col("label"), F.col("id")).alias("label"))


def labels_by_place(edges: DataFrame, place_cols, max_iter: int = 60) -> DataFrame:
    """The rows of :func:`components_by_place` for vertices that touch an edge; any other is a component of its own."""
    kind = edges.schema["src"].dataType
    trees = (edges.repartition(*place_cols).select("src", "dst")
             .mapInArrow(_connect_portions, T.StructType([T.StructField("id", kind), T.StructField("root", kind)])))
    trees = lineage_cut(trees, "cc_trees")
    labels = lineage_cut(trees.groupBy("id").agg(F.min("root").alias("label"), F.max("root").alias("last")), "cc_labels")
    torn = labels.filter("label <> last")
    if not torn.isEmpty():
        between = trees.join(torn, "id").select(F.col("root").alias("src"), F.col("label").alias("dst")).filter("src <> dst")
        roots = connected_components(between.select(F.explode(F.array("src", "dst")).alias("id")), between, max_iter)
        labels = labels.join(roots.select(F.col("id").alias("label"), F.col("label").alias("root")), "label", "left").select(
            "id", F.coalesce("root", "label").alias("label"))
    return labels.select("id", "label")
