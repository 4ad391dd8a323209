"""NumPy and Arrow kernels that run on executors, on batches already partitioned and sorted by Spark."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Parameter columns of the clamped affine step ``x -> clamp(_keep * x + _push, _low, _high)``.
STEP_COLUMNS = ("_keep", "_push", "_low", "_high")


def chain_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run a prefix scan, replacing each row's step with the cumulative composition of the steps in its chain.

    A chain is a run of consecutive rows, numbered from 1 by ``_link``, and may span batch boundaries.
    """
    carry = np.zeros((len(STEP_COLUMNS), 1))
    for batch in batches:
        steps = np.hstack([carry, [batch[name].to_numpy() for name in STEP_COLUMNS]])
        num_preceding = np.minimum(
            np.append(0, batch["_link"].to_numpy() - 1), np.arange(steps.shape[1])
        )
        stride = 1
        while (indices := np.flatnonzero(num_preceding >= stride)).size:
            steps[:, indices] = _compose_steps(
                steps[:, indices - stride], steps[:, indices]
            )
            stride *= 2
        carry = steps[:, -1:]
        for name, values in zip(STEP_COLUMNS, steps[:, 1:]):
            batch = batch.set_column(
                batch.schema.get_field_index(name), name, pa.array(values)
            )
        yield batch


def _compose_steps(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    scale, offset, low, high = second
    return np.vstack(
        [
            first[0] * scale,
            first[1] * scale + offset,
            np.clip(first[2:] * scale + offset, low, high),
        ]
    )


def z_order(*cells: pa.Array) -> pa.Array:
    """Compute Z-order keys from non-negative 32-bit grid coordinates; nearby points usually get nearby keys."""
    coordinates = np.column_stack([cell.to_numpy() for cell in cells]).astype(">u4")
    num_rows, num_dims = coordinates.shape
    bits = np.unpackbits(
        coordinates.view(np.uint8).reshape(num_rows, num_dims, 4), axis=2
    )
    keys = np.packbits(bits.transpose(0, 2, 1).reshape(num_rows, num_dims * 32), axis=1)
    return pa.Array.from_buffers(
        pa.binary(num_dims * 4), num_rows, [None, pa.py_buffer(keys)]
    ).cast(pa.binary())


def nearest_in_block(block: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` nearest neighbours by ``point``, with distances, for each row flagged ``own`` in a block."""
    ids, query_idx = block["id"].to_numpy(), np.flatnonzero(block["own"].to_numpy())
    points = block["point"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    if len(ids) <= k:
        query_idx = query_idx[:0]
    with np.errstate(over="ignore", invalid="ignore"):
        sq_distances = sum(
            (coords[query_idx, None] - coords) ** 2 for coords in points.T
        )
    # Cap NaN and infinite distances at the largest float so they still sort before the infinite self-distance.
    sq_distances = np.nan_to_num(sq_distances, nan=np.finfo(float).max)
    sq_distances[np.arange(len(query_idx)), query_idx] = np.inf
    nearest_idx = np.argpartition(sq_distances, min(k, len(ids)) - 1, axis=1)[:, :k]
    distances = np.sqrt(np.take_along_axis(sq_distances, nearest_idx, axis=1))
    return pa.table(
        {
            "id": ids[query_idx].repeat(k),
            "neighbour": ids[nearest_idx].ravel(),
            "distance": distances.ravel(),
        }
    )


def deduplicate_batches(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], max_col: str
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch by ``keys``, keeping the maximum value of ``max_col``."""
    for batch in batches:
        deduplicated = (
            pa.table(batch)
            .group_by(list(keys), use_threads=False)
            .aggregate([(max_col, "max")])
        )
        yield from deduplicated.rename_columns({f"{max_col}_max": max_col}).select(
            batch.schema.names
        ).to_batches()


def prune_tree(tree: pa.Table, max_depth: int) -> pa.Table:
    """Prune a saved decision tree to ``max_depth`` and renumber its nodes.

    Sibling leaves with the same prediction are merged into their parent, as they are at the end of training.
    """
    nodes = {node["id"]: node for node in tree["nodeData"].to_pylist()}
    leaf_node = next(node for node in nodes.values() if node["leftChild"] < 0)
    leaf_fields = {
        name: leaf_node[name] for name in ("gain", "leftChild", "rightChild", "split")
    }

    def prune_subtree(node: dict, new_id: int, remaining_depth: int) -> list[dict]:
        if remaining_depth and node["leftChild"] >= 0:
            left = prune_subtree(
                nodes[node["leftChild"]], new_id + 1, remaining_depth - 1
            )
            right = prune_subtree(
                nodes[node["rightChild"]], new_id + 1 + len(left), remaining_depth - 1
            )
            if (
                len(left) + len(right) > 2
                or left[0]["prediction"] != right[0]["prediction"]
            ):
                return [
                    node
                    | {
                        "id": new_id,
                        "leftChild": left[0]["id"],
                        "rightChild": right[0]["id"],
                    },
                    *left,
                    *right,
                ]
        return [node | leaf_fields | {"id": new_id}]

    pruned_nodes = pa.array(
        prune_subtree(nodes[0], 0, max_depth), tree["nodeData"].type
    )
    return pa.table(
        {"treeID": tree["treeID"][: len(pruned_nodes)], "nodeData": pruned_nodes}
    )
