"""Connected components by iterative graph contraction."""

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from arpent.kernels.arrays import label_components
from arpent.operators.partitioning import join_summary
from arpent.storage import materialize

LINKS_PER_TASK = 1_000_000


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.concat_batches(batches)
        nodes = pa.concat_arrays(edges.columns).unique().sort()
        roots = label_components(
            len(nodes),
            *(pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns),
        )
        yield pa.record_batch({"node": nodes, "component": nodes.take(roots)})


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each ``node`` in the edge list (``a``, ``b``) with its smallest reachable node as ``component``.

    Each task contracts a bounded range partition of the edges. Nodes shared between partitions connect their local
    components, forming a smaller graph that is solved recursively. The graph shrinks fastest when nodes that are
    close in sort order are also connected.
    """
    edges = materialize(edges.select("a", "b"))
    node_type = edges.schema["a"].dataType.simpleString()
    schema = f"node {node_type}, component {node_type}"
    num_partitions = math.ceil(edges.count() / links_per_task)
    if num_partitions <= 1:
        return edges.coalesce(1).mapInArrow(_contract_links, schema)

    local_components = materialize(
        edges.repartitionByRange(num_partitions, "a", "b").mapInArrow(
            _contract_links, schema
        )
    )
    min_components = local_components.groupBy("node").agg(expr("min(component) AS a"))
    component_edges = (
        join_summary(local_components, min_components, ["node"])
        .filter("a != component")
        .selectExpr("a", "component AS b")
        .distinct()
    )
    merged = connected_components(component_edges, links_per_task).withColumnRenamed(
        "node", "a"
    )
    return join_summary(min_components, merged, ["a"], "left").selectExpr(
        "node", "coalesce(component, a) AS component"
    )
