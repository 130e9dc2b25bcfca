"""Connected components by iterative graph contraction.

In each iteration, every task finds the local components of its own chunks of edges. Each node is
relabelled to the lowest-hash node that any task connected it to, and self-loops are dropped. Even
with one edge per task this shrinks the graph by a constant factor, so a chain of any length takes a
logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). The chunk size is fixed, regardless of component size or node degree.
"""

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from ordertrail.operators.frames import materialize
from ordertrail.schemas import LONG, build_schema

# Pickle this module by value so executors can run its code without the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One million edges at Spark's default Arrow batch size.
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the undirected edges `a`-`b` to its representative node, `component`."""
    mappings = []
    while True:
        mapping = materialize(_find_representatives(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges = materialize(_contract_edges(edges, mapping))
        if edges.isEmpty():
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    hashes = {
        f"hash_{endpoint}": xxhash64(endpoint, lit(seed)) for endpoint in ("a", "b")
    }
    node_type = edges.schema["a"].dataType
    return (
        edges.withColumns(hashes)
        .mapInPandas(
            _find_local_components,
            build_schema(node=node_type, member=node_type, hash=LONG),
        )
        .groupBy("node")
        .agg(min_by("member", "hash").alias("component"))
    )


def _find_local_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pd.concat(chunk)
        endpoint_codes, nodes = pd.factorize(np.concatenate([edges["a"], edges["b"]]))
        hashes = np.empty(len(nodes), np.int64)
        hashes[endpoint_codes] = np.concatenate([edges["hash_a"], edges["hash_b"]])
        hash_order = np.argsort(hashes)
        a, b = np.argsort(hash_order)[endpoint_codes].reshape(2, -1)
        roots = hash_order[label_components(a, b, len(nodes))]
        yield pd.DataFrame(
            {"node": nodes[hash_order], "member": nodes[roots], "hash": hashes[roots]}
        )


def label_components(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    root = np.arange(num_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF("a", "new_a"), "a")
        .join(mapping.toDF("b", "new_b"), "b")
        .where(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
