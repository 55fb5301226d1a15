"""Storage of fitted trees, and distributed lookup of the leaf each row reaches.

A tree with no depth limit has about as many nodes as training examples, so it is stored in a table:
a *crown* holds the top levels of a group of trees, and *parts* hold the subtrees below. Small trees
are sent to every task. For large trees only the crown is. Their parts are grouped into task-sized
*bundles*, and a row is shuffled once to each bundle it needs, however many trees it traverses there.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, broadcast, col, length

from rinkcast.learning.shards import (
    iter_rows,
    serialize_arrays,
    positions_by_key,
    to_matrix,
    unpack,
)
from rinkcast.learning.trees import Trees
from rinkcast.session import eager_shuffle_cleanup, materialize_as_parquet

CROWN = -1

PART_SCHEMA = "member long, part long, payload binary, gains array<double>"
LEAF_SCHEMA = "row long, tree int, leaf long, depth int, estimate double"

BUNDLE_BYTES = 24 << 20

# A bundle that receives more feature values than this is replicated, and its rows are spread
# across the replicas.
VALUES_PER_COPY = 1 << 25

# Replicas are processed in rounds. Each round shuffles a row about this many times.
MAX_CONCURRENT_TRIPS = 2

_TRAVERSAL_BATCH_SIZE = 1 << 18
_ROWS_PER_REQUEST = 2048

# Task input: the parts of its bundle, followed by traversal requests, whose ``part`` is null.
_REQUEST_SCHEMA = "task long, part long, payload binary"


class TreeGroup(NamedTuple):
    """A reference to a stored group of a forest's trees: table path, member key and size."""

    path: str
    member: int
    n_bytes: int

    def parts(self, spark: SparkSession) -> DataFrame:
        """Read the rows that store this group's crown and subtrees."""
        return read_parts(spark, self.path, [self.member])


def read_parts(spark: SparkSession, path: str, members: Sequence[int]) -> DataFrame:
    """Read the rows for the given forests from a tree table."""
    return (
        spark.read.schema(PART_SCHEMA).parquet(path).filter(col("member").isin(members))
    )


def build_part_row(
    member: int, part: int, payload: bytes, gains: np.ndarray
) -> pa.RecordBatch:
    """Build a ``PART_SCHEMA`` row. ``gains`` is the part's squared error reduction per feature."""
    record = {
        "member": member,
        "part": part,
        "payload": payload,
        "gains": gains.astype(np.float64),
    }
    return pa.RecordBatch.from_pylist([record])


def serialize_crown(
    trees: Trees, nodes: np.ndarray, part_ids: np.ndarray, tree_ids: np.ndarray
) -> bytes:
    """Serialize a crown's level-ordered ``nodes``, where traversal resumes, and its tree ids."""
    part_ids = part_ids[nodes]
    resume_nodes = np.arange(len(nodes))
    for _, indices in positions_by_key(part_ids, part_ids != CROWN):
        resume_nodes[indices] = np.arange(len(indices))
    return serialize_arrays(
        [
            np.frombuffer(trees.to_bytes(nodes), np.uint8),
            part_ids,
            resume_nodes,
            tree_ids,
        ]
    )


def _deserialize_trees(part: int, payload: bytes) -> Trees:
    return Trees.from_bytes(unpack(payload)[0].tobytes() if part == CROWN else payload)


class _Traversals(NamedTuple):
    """Traversal state per (row, tree) pair: the current node within a part, and its depth."""

    rows: np.ndarray
    trees: np.ndarray
    nodes: np.ndarray
    depths: np.ndarray


class _CrownRouter:
    """Uses a stored crown to route each (row, tree) pair to the node where traversal resumes."""

    def __init__(self, payload: bytes) -> None:
        self.trees = _deserialize_trees(CROWN, payload)
        _, self.parts, self.onward, self.numbers = unpack(payload)

    def walks(self, matrix: np.ndarray) -> Iterator[tuple[int, _Traversals]]:
        """Traverse the crown for every (row, tree) pair and yield each batch's results by part."""
        n_trees = len(self.numbers)
        for start in range(0, len(matrix) * n_trees, _TRAVERSAL_BATCH_SIZE):
            stop = min(start + _TRAVERSAL_BATCH_SIZE, len(matrix) * n_trees)
            rows, roots = np.divmod(np.arange(start, stop), n_trees)
            exit_nodes, depths = self.trees.walk(matrix, rows, roots)
            columns = np.int32(
                [rows, self.numbers[roots], self.onward[exit_nodes], depths]
            )
            for part, indices in positions_by_key(self.parts[exit_nodes]):
                yield part, _Traversals(*columns[:, indices])


def sum_tree_predictions(
    payloads: Mapping[int, bytes], matrix: np.ndarray
) -> np.ndarray:
    """Sum each row's predictions over a tree group whose parts are all in memory."""
    sums = np.zeros(len(matrix))
    routed = _CrownRouter(payloads[CROWN]).walks(matrix)
    for part, group in groupby(sorted(routed, key=itemgetter(0)), itemgetter(0)):
        trees = _deserialize_trees(part, payloads[part])
        for _, traversals in group:
            leaves, _ = trees.walk(matrix, traversals.rows, traversals.nodes)
            sums += np.bincount(traversals.rows, trees.values[leaves], len(matrix))
    return sums


def _route_rows(
    crown: bytes, bundles: Mapping[int, int], batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    """Route chunks of rows to bundles, yielding (bundle, row ids, features, parts, traversals)."""
    router = _CrownRouter(crown)
    step = _ROWS_PER_REQUEST
    for chunk in (
        batch.slice(i, step) for batch in batches for i in range(0, len(batch), step)
    ):
        ids = chunk["row"].to_numpy()
        matrix = to_matrix(chunk["features"]).astype(np.float32)
        for bundle, group in groupby(
            router.walks(matrix), lambda item: bundles[item[0]]
        ):
            columns = [
                np.int32([np.full(len(state.rows), part), *state])
                for part, state in group
            ]
            part_ids, rows, *other_columns = np.hstack(columns)
            unique_rows, rows = np.unique(rows, return_inverse=True)
            yield bundle, ids[unique_rows], matrix[unique_rows], part_ids, np.int32(
                [rows, *other_columns]
            )


def _measure_bundle_loads(
    routes: partial, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for bundle, ids, matrix, part_ids, _ in routes(batches):
        record = {
            "bundle": bundle,
            "n_rows": len(ids),
            "n_values": matrix.size + len(part_ids),
        }
        yield pa.RecordBatch.from_pylist([record])


def _emit_requests(
    routes: partial,
    tasks: Mapping[int, range],
    turn: range,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for bundle, ids, *arrays in routes(batches):
        task = tasks[bundle][hash((int(ids[0]), bundle)) % len(tasks[bundle])]
        if task in turn:
            part = pa.nulls(1, pa.int64())
            payload = serialize_arrays([ids, *arrays])
            yield pa.record_batch({"task": [task], "part": part, "payload": [payload]})


def _traverse_to_leaves(
    trees_by_part: Mapping[int, Trees], request: bytes
) -> Iterator[pa.RecordBatch]:
    ids, matrix, part_ids, traversals = unpack(request)
    for part, indices in positions_by_key(part_ids):
        trees, (rows, tree_ids, nodes, crown_depths) = trees_by_part[
            part
        ], traversals.take(indices, axis=1)
        leaves, depths = trees.walk(matrix, rows, nodes)
        leaf_ids = leaves + np.int64(part - CROWN << 32)
        columns = (
            ids[rows],
            tree_ids,
            leaf_ids,
            crown_depths + depths,
            trees.values[leaves],
        )
        yield pa.record_batch(
            list(columns), ["row", "tree", "leaf", "depth", "estimate"]
        )


def _process_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trees_by_part = {}
    for _, part, payload in iter_rows(batches):
        if part is None:
            yield pa.concat_batches(list(_traverse_to_leaves(trees_by_part, payload)))
        else:
            trees_by_part[part] = _deserialize_trees(part, payload)


def _assign_bundles(parts_df: DataFrame) -> dict[int, int]:
    """Map each part to a bundle. Adjacent parts stay together, as a tree's parts are adjacent."""
    # Safe to collect: there are fewer parts than crown nodes.
    size_table = (
        parts_df.select("part", length("payload").cast("long"))
        .toArrow()
        .sort_by("part")
    )
    part_ids, sizes = (column.to_numpy() for column in size_table.columns)
    bundle_ids = (
        (sizes.cumsum() - sizes) * math.ceil(sizes.sum() / BUNDLE_BYTES) // sizes.sum()
    )
    return dict(zip(part_ids.tolist(), bundle_ids.tolist()))


def find_leaves(tree_group: TreeGroup, rows: DataFrame) -> DataFrame:
    """Return the leaf each row reaches in each tree, as materialized ``LEAF_SCHEMA`` rows.

    ``rows`` must be materialized and have ``row`` and ``features`` columns.
    """
    spark, rows = rows.sparkSession, rows.select("row", "features")
    parts_df = tree_group.parts(spark)
    crown = bytes(
        parts_df.filter(col("part") == CROWN).select("payload").collect()[0][0]
    )
    bundles, tasks, n_tasks, n_shuffled_rows = _assign_bundles(parts_df), {}, 0, 0
    routes = partial(_route_rows, crown, bundles)
    loads_df = rows.mapInArrow(
        partial(_measure_bundle_loads, routes),
        "bundle long, n_rows long, n_values long",
    )
    for bundle, n_rows, n_values in (
        loads_df.groupBy("bundle").sum("n_rows", "n_values").collect()
    ):
        tasks[bundle] = range(n_tasks, n_tasks + math.ceil(n_values / VALUES_PER_COPY))
        n_tasks, n_shuffled_rows = tasks[bundle].stop, n_shuffled_rows + n_rows
    if not tasks:
        return spark.createDataFrame([], LEAF_SCHEMA)

    def run_round(turn: range) -> DataFrame:
        pairs = (
            (part, task)
            for part, bundle_id in bundles.items()
            for task in tasks.get(bundle_id, ())
        )
        assignments = pa.table(
            list(zip(*(pair for pair in pairs if pair[1] in turn))), ["part", "task"]
        )
        return materialize_as_parquet(
            parts_df.join(broadcast(spark.createDataFrame(assignments)), "part")
            .select("task", "part", "payload")
            .union(
                rows.mapInArrow(
                    partial(_emit_requests, routes, tasks, turn), _REQUEST_SCHEMA
                )
            )
            .repartitionById(len(turn), col("task").cast("int"))
            .sortWithinPartitions(asc_nulls_last("part"))
            .mapInArrow(_process_requests, LEAF_SCHEMA)
        )

    n_rounds = math.ceil(n_shuffled_rows / rows.count() / MAX_CONCURRENT_TRIPS)
    step = max(math.ceil(n_tasks / n_rounds), spark.sparkContext.defaultParallelism)
    with eager_shuffle_cleanup(spark):
        rounds = (
            range(n_tasks)[start : start + step] for start in range(0, n_tasks, step)
        )
        return reduce(DataFrame.union, map(run_round, rounds))
