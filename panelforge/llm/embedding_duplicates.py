"""Exact near-duplicate clustering of embeddings by dual-tree traversal of a distributed cover tree.

The upper tree levels are DataFrames, traversed with joins. Nodes are split until every leaf (a
cell) fits in a single task. Each cell pair that the covering radii cannot prune or accept is then
traversed further within one task. At any level, node pairs entirely within the threshold are
counted in bulk, which avoids enumerating all pairs in a large group of duplicates.

Pruning efficiency depends on the data. Clustered vectors leave few candidate cell pairs. Uniformly
distributed high-dimensional vectors leave nearly all, and then any exact method is quadratic.
Memory stays bounded either way: cells are packed into fixed-size bundles, and a task loads two
bundles at a time. A cell's tree is shuffled in small chunks, once per bundle it is compared with.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_repeat,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    forall,
    greatest,
    least,
    lit,
    log2,
    min_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from panelforge.llm.arrays import run_start_mask, unpack_binary
from panelforge.llm.cover_tree import (
    NODE_DTYPE,
    DISTANCE_TOLERANCE,
    CoverTree,
    find_linked_node_pairs,
    build_epsilon_net,
    cosine_to_euclidean,
)
from panelforge.llm.graph import find_connected_components, union_find, with_components
from panelforge.operators.joins import broadcast_if_small
from panelforge.sources.scratch import materialize, working_tables

CELL_SIZE = 8192
MAX_CHILDREN = 64
BUNDLE_BYTES = 32 << 20

# Approximate sample size for choosing an upper-level node's child centres. Radii are then
# computed over all points, so sampling affects performance but not correctness.
_MAX_CENTRE_CANDIDATES = 512
# Spark reads, sorts and converts thousands of rows at a time, so a row must not hold a whole cell.
_CHUNK_BYTES = 8 << 10
_TILE_KEYS = ["low_bundle", "high_bundle"]
_LINK_SCHEMA = "id long, n_links long, relative long"

Materializer = Callable[[DataFrame], DataFrame]
Batches = Iterator[pa.RecordBatch]


def cluster_embeddings(
    embeddings_df: DataFrame,
    min_cosine: float = 0.9,
    cell_size: int = CELL_SIZE,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every input row.

    Two ``embedding`` values are linked if their double-precision cosine similarity is at least
    ``min_cosine``. ``n_links`` counts a vector's direct links. Each connected component is
    identified by its smallest id, and that vector is marked as kept.

    Vectors that are null, empty or zero, or contain null or non-finite values, have no links.
    Vectors of different dimensions are never linked. Rows with a null id are kept and have no links
    or component. Rows with a duplicate id all get the result for their lexicographically greatest
    valid vector. Empty input produces empty output, and extra columns are ignored.
    """
    if not -1 <= min_cosine < 1 or cell_size < 1 or bundle_bytes < 1:
        raise ValueError(
            "min_cosine must be from -1 to below 1, and both sizes positive"
        )
    with working_tables(embeddings_df.sparkSession, "cover-tree") as store:
        points_df, levels = _build_upper_levels(
            store(_normalize_embeddings(embeddings_df)), cell_size, store
        )
        nodes_df = reduce(DataFrame.unionByName, levels)
        cells_df = nodes_df.filter(col("size") <= cell_size)
        fully_linked_df, candidates_df = _traverse_upper_levels(
            levels, cells_df, cosine_to_euclidean(min_cosine), store
        )

        tiled_df = _assign_tiles(candidates_df, cells_df, bundle_bytes, store)
        links_df = _find_cell_links(tiled_df, points_df, min_cosine, store)
        links_df = store(
            links_df.unionByName(
                _expand_node_links(fully_linked_df, nodes_df, cells_df, points_df)
            )
        )
        components_df = find_connected_components(links_df.select("id", "relative"))
        counts_df = links_df.groupBy("id").agg(F.sum("n_links").alias("n_links"))
        counts_df = materialize(counts_df, "link-counts")
    result_df = embeddings_df.selectExpr("bigint(vec_id) AS id").join(
        counts_df, "id", "left"
    )
    return with_components(
        result_df.fillna({"n_links": 0}), components_df
    ).withColumnRenamed("id", "vec_id")


def _norm(vector: Column) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, value: acc + value * value))


def _normalize_embeddings(embeddings_df: DataFrame) -> DataFrame:
    """L2-normalize the valid vectors and assign each to the root ``node`` for its dimension."""
    vector = col("vector")

    def divide_by(divisor: Column) -> Column:
        return zip_with(vector, array_repeat(divisor, F.size(vector)), try_divide)

    max_abs = array_max(transform(vector, lambda value: F.abs(value)))
    valid_df = (
        embeddings_df.selectExpr(
            "bigint(vec_id) AS id", "cast(embedding AS array<double>) AS vector"
        )
        .filter(col("id").isNotNull() & forall(vector, lambda value: value.isNotNull()))
        .filter((max_abs > 0) & (max_abs < float("inf")))
        .groupBy("id")
        .agg(F.max(vector).alias("vector"))
    )
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    exponent = least(floor(log2(max_abs)), lit(1023))
    scaled_df = valid_df.withColumn("vector", divide_by(F.pow(2.0, exponent)))
    return scaled_df.select(
        "id",
        divide_by(_norm(vector)).alias("vector"),
        F.size(vector).cast("long").alias("node"),
    )


def _build_upper_levels(
    points_df: DataFrame, cell_size: int, store: Materializer
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their cell id in ``node``, and each level's nodes, roots first."""
    roots_df = points_df.groupBy("node").agg(
        count("*").alias("size"),
        F.min("id").alias("first_id"),
        lit(2.0).alias("radius"),
        min_by("vector", "id").alias("centre"),
        array("node").alias("path"),
    )
    levels, leaf_point_dfs = [store(roots_df)], []
    while n_oversized := (
        oversized_df := levels[-1].filter(col("size") > cell_size)
    ).count():
        sizes_df = broadcast_if_small(oversized_df.select("node", "size"), n_oversized)
        leaf_point_dfs.append(points_df.join(sizes_df, "node", "left_anti"))
        points_df, children_df = _split_nodes(
            points_df.join(sizes_df, "node"), oversized_df, cell_size, store
        )
        levels.append(children_df)
    return reduce(DataFrame.unionByName, [points_df, *leaf_point_dfs]), levels


def _split_nodes(
    points_df: DataFrame, oversized_df: DataFrame, cell_size: int, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Split oversized nodes, assigning points to their nearest child in cell-sized blocks."""
    point_hash = xxhash64("id", "node")
    candidates = points_df.filter(
        pmod(point_hash, col("size")) < _MAX_CENTRE_CANDIDATES
    ).groupBy("node")
    candidates = candidates.agg(_collect_sorted_points(point_hash)).join(
        oversized_df, "node"
    )
    schema = "node long, centres array<array<double>>"
    centres_df = store(candidates.mapInArrow(partial(_pick_centres, cell_size), schema))
    centres_df = centres_df.join(oversized_df.select("node", "size", "path"), "node")

    n_blocks = ceil(col("size") / cell_size)
    salted_df = points_df.select(
        "id", "vector", "node", pmod(point_hash, n_blocks).alias("block")
    )
    block_centres_df = centres_df.withColumn(
        "block", explode(sequence(lit(0), n_blocks - 1))
    )
    schema = "id long, vector array<double>, node long, child int, distance double"
    cogrouped = salted_df.groupBy("node", "block").cogroup(
        block_centres_df.groupBy("node", "block")
    )
    assigned_df = cogrouped.applyInArrow(_assign_to_children, schema)
    child_id = xxhash64("node", "child")
    assigned_df = store(assigned_df.withColumn("node", child_id))

    child_centres_df = centres_df.select(
        "*", posexplode("centres").alias("child", "centre")
    ).select(
        child_id.alias("node"), "centre", array_append("path", child_id).alias("path")
    )
    children_df = assigned_df.groupBy("node").agg(
        count("*").alias("size"),
        F.min("id").alias("first_id"),
        F.max("distance").alias("radius"),
    )
    return assigned_df.select("id", "vector", "node"), store(
        children_df.join(child_centres_df, "node")
    )


def _collect_sorted_points(sort_key: Column) -> Column:
    return sort_array(collect_list(struct(sort_key, "id", "vector"))).alias("points")


def _traverse_upper_levels(
    levels: list[DataFrame],
    cells_df: DataFrame,
    max_distance: float,
    store: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return fully linked node pairs and candidate cell pairs, both as columns ``a`` and ``b``."""
    candidates_df = levels[0].selectExpr("node AS a", "node AS b")
    fully_linked_df = candidates_df.limit(0)
    for depth, level_df in enumerate(levels[1:], 1):
        # Carry cells from earlier levels forward by treating each as its own child.
        earlier_cells_df = cells_df.filter(F.size("path") <= depth).withColumn(
            "parent", col("node")
        )
        children_df = level_df.withColumn("parent", col("path")[depth - 1]).unionByName(
            earlier_cells_df
        )
        children_df = children_df.select("parent", struct("node", "centre", "radius"))
        pairs_df = candidates_df.join(children_df.toDF("a", "x"), "a").join(
            children_df.toDF("b", "y"), "b"
        )
        distance = _norm(zip_with("x.centre", "y.centre", lambda x, y: x - y))
        radius_sum = col("x.radius") + col("y.radius")
        pairs_df = pairs_df.filter("a <> b OR x.node <= y.node").filter(
            distance - radius_sum <= max_distance + DISTANCE_TOLERANCE
        )
        is_fully_linked = distance + radius_sum <= max_distance - DISTANCE_TOLERANCE
        pairs_df = store(
            pairs_df.select("x.node", "y.node", is_fully_linked).toDF(
                "a", "b", "is_whole"
            )
        )
        fully_linked_df = fully_linked_df.union(
            pairs_df.filter("is_whole").select("a", "b")
        )
        candidates_df = pairs_df.filter("NOT is_whole").select("a", "b")
    return fully_linked_df, candidates_df


def _expand_node_links(
    fully_linked_df: DataFrame,
    nodes_df: DataFrame,
    cells_df: DataFrame,
    points_df: DataFrame,
) -> DataFrame:
    """Expand linked node pairs into per-point link counts and edges to the nodes' smallest ids."""
    edges_df = fully_linked_df.union(fully_linked_df.filter("a <> b").select("b", "a"))
    node_stats_df = nodes_df.select("node", struct("size", "first_id"))
    edges_df = edges_df.join(node_stats_df.toDF("a", "x"), "a").join(
        node_stats_df.toDF("b", "y"), "b"
    )
    link_counts_df = edges_df.groupBy("a", "x.first_id").agg(
        expr("sum(y.size - int(a = b)) AS n")
    )
    cell_links_df = (
        cells_df.select("node", explode("path").alias("a"))
        .join(link_counts_df, "a")
        .groupBy("node")
        .agg(F.sum("n").alias("n_links"), F.min("first_id").alias("relative"))
    )
    point_links_df = points_df.join(cell_links_df, "node").select(
        "id", "n_links", "relative"
    )
    return point_links_df.union(edges_df.selectExpr("x.first_id", "0L", "y.first_id"))


def _assign_tiles(
    pairs_df: DataFrame, cells_df: DataFrame, bundle_bytes: int, store: Materializer
) -> DataFrame:
    """Assign each cell pair to a tile, keyed by the two bundles that contain its cells.

    Adjacent cells in the tree share a bundle, which exceeds ``bundle_bytes`` by at most one cell.
    """
    # Each point needs space for its coordinates, its id and up to two nodes.
    n_bytes = col("size") * (8 * F.size("centre") + 8 + 2 * NODE_DTYPE.itemsize)
    total_bytes = cells_df.agg(F.sum(n_bytes)).first()[0] or 1
    # Use smaller bundles for small inputs so that each core gets about two tiles.
    min_bundles = 2 * math.sqrt(cells_df.sparkSession.sparkContext.defaultParallelism)
    bundle_bytes = min(bundle_bytes, math.ceil(total_bytes / min_bundles))
    byte_offset = F.sum(n_bytes).over(Window.orderBy("path")) - n_bytes
    bundles_df = store(
        cells_df.select("node", floor(byte_offset / bundle_bytes).alias("bundle"))
    )
    bundled_pairs_df = pairs_df.join(bundles_df.toDF("a", "x"), "a").join(
        bundles_df.toDF("b", "y"), "b"
    )
    tiled_df = bundled_pairs_df.select(least("x", "y"), greatest("x", "y"), "a", "b")
    return store(tiled_df.toDF(*_TILE_KEYS, "a", "b"))


def _find_cell_links(
    pairs_df: DataFrame, points_df: DataFrame, min_cosine: float, store: Materializer
) -> DataFrame:
    def build_tree(cell: pa.Table) -> pa.Table:
        return _serialize_cell_tree(cell, cosine_to_euclidean(min_cosine))

    def find_tile_links(tile: pa.Table, chunks: pa.Table) -> pa.Table:
        return _traverse_tile(tile, _deserialize_trees(chunks), min_cosine)

    points_by_cell = points_df.withColumn("draw", xxhash64("id")).groupBy("node")
    trees_df = store(
        points_by_cell.applyInArrow(build_tree, "node long, piece long, content binary")
    )
    tile_cells_df = store(
        pairs_df.select(*_TILE_KEYS, explode(array("a", "b")).alias("node")).distinct()
    )
    n_partitions = max(1, 2 * tile_cells_df.select(*_TILE_KEYS).distinct().count())
    pairs_by_tile, chunks_by_tile = (
        df.repartition(n_partitions, *_TILE_KEYS).groupBy(*_TILE_KEYS)
        for df in (pairs_df, trees_df.join(tile_cells_df, "node"))
    )
    return pairs_by_tile.cogroup(chunks_by_tile).applyInArrow(
        find_tile_links, _LINK_SCHEMA
    )


def _iter_rows(batches: Batches) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        yield from (dict(zip(batch.schema.names, row)) for row in zip(*batch.columns))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _pick_centres(cell_size: int, batches: Batches) -> Batches:
    """Select child centres from a half-radius epsilon-net, starting with the node's own centre."""
    for row in _iter_rows(batches):
        _, _, vectors = row["points"].values.flatten()
        candidates = np.vstack([row["centre"].values.to_numpy(), _to_matrix(vectors)])
        offsets = candidates - candidates[0]
        radius = np.linalg.norm(offsets, axis=1).max()
        if radius > DISTANCE_TOLERANCE:
            candidates = candidates[np.unique(build_epsilon_net(offsets / radius, 0.5))]
        else:
            candidates[:] = candidates[0]
        n_children = min(MAX_CHILDREN, 3 * row["size"].as_py() // cell_size)
        centres = candidates[:n_children].tolist()
        yield pa.record_batch({"node": [row["node"]], "centres": [centres]})


def _assign_to_children(block: pa.Table, parent: pa.Table) -> pa.Table:
    """Assign points to the nearest child, or round-robin if all child centres are identical."""
    if not len(block):
        return pa.table({})
    block = block.sort_by("id")
    points = _to_matrix(block["vector"].combine_chunks())
    centres = _to_matrix(parent["centres"][0].values)
    offsets = centres - centres[0]
    if offsets.any():
        scores = (points - centres[0]) @ offsets.T - (offsets**2).sum(axis=1) / 2
        child = scores.argmax(axis=1)
    else:
        child = (parent["block"][0].as_py() + np.arange(len(block))) % len(centres)
    return pa.table(
        {
            "id": block["id"],
            "vector": block["vector"],
            "node": block["node"],
            "child": child.astype(np.int32),
            "distance": np.linalg.norm(points - centres[child], axis=1),
        }
    )


def _serialize_cell_tree(cell: pa.Table, max_distance: float) -> pa.Table:
    """Build a cell's tree and serialize its matrix shape, ids, points and nodes as numbered chunks."""
    cell = cell.sort_by([("draw", "ascending"), ("id", "ascending")])
    tree = CoverTree.build(
        cell["id"].to_numpy(), _to_matrix(cell["vector"].combine_chunks()), max_distance
    )
    shape = np.array(tree.points.shape, np.int64)
    serialized = b"".join(
        values.tobytes() for values in (shape, tree.ids, tree.points, tree.nodes)
    )
    chunks = [
        serialized[start : start + _CHUNK_BYTES]
        for start in range(0, len(serialized), _CHUNK_BYTES)
    ]
    node = pa.repeat(cell["node"][0], len(chunks))
    return pa.table({"node": node, "piece": np.arange(len(chunks)), "content": chunks})


def _deserialize_trees(chunks: pa.Table) -> dict[int, CoverTree]:
    chunks = chunks.sort_by([("node", "ascending"), ("piece", "ascending")])
    cell_ids, (content, offsets) = chunks["node"].to_numpy(), unpack_binary(
        chunks["content"].combine_chunks()
    )
    starts = np.flatnonzero(run_start_mask(cell_ids))
    trees = {}
    for cell_id, serialized in zip(
        cell_ids[starts].tolist(), np.split(content, offsets[starts[1:]])
    ):
        words = serialized.view(np.int64)
        size, n_dimensions = words[:2]
        ids, points, nodes = np.split(words[2:], [size, size * (1 + n_dimensions)])
        trees[cell_id] = CoverTree(
            ids, points.view(np.float64).reshape(size, -1), nodes.view(NODE_DTYPE)
        )
    return trees


def _traverse_tile(
    pairs: pa.Table, trees: dict[int, CoverTree], min_cosine: float
) -> pa.Table:
    """Return the link count and component representative for each linked point in a tile."""
    ids = np.concatenate([tree.ids for tree in trees.values()])
    end_offsets = np.cumsum([len(tree.ids) for tree in trees.values()])
    indices_by_cell = dict(zip(trees, np.split(np.arange(len(ids)), end_offsets[:-1])))
    n_links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist()):
        linked, counts, representatives = _traverse_cells(
            trees[a], trees[b], min_cosine
        )
        if len(linked):
            indices = np.append(indices_by_cell[a], indices_by_cell[b])
            n_links[indices[linked]] += counts
            roots = union_find(roots, indices[linked], indices[representatives])
    linked = np.flatnonzero(n_links)
    return pa.table(
        {"id": ids[linked], "n_links": n_links[linked], "relative": ids[roots[linked]]}
    )


def _traverse_cells(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the linked points' indices (left tree first), link counts and component roots."""
    left_sizes = left.sizes()
    right_sizes = right.sizes()
    left_counts = np.zeros_like(left_sizes)
    right_counts = np.zeros_like(right_sizes)
    roots = np.arange(len(left.ids) + len(right.ids))
    for a, b in find_linked_node_pairs(left, right, min_cosine):
        np.add.at(left_counts, a, right_sizes[b])
        np.add.at(right_counts, b, left_sizes[a])
        roots = union_find(
            roots, left.nodes["start"][a], len(left.ids) + right.nodes["start"][b]
        )

    # All points in a linked node share a component, so union each with its predecessor.
    joins_previous = np.append(
        left.to_points(left_counts, 1), right.to_points(right_counts, 1)
    )
    roots = union_find(
        roots, np.flatnonzero(joins_previous), np.flatnonzero(joins_previous) - 1
    )
    if left is right:
        n_links = left.to_points(left_counts) - 1
    else:
        n_links = np.append(left.to_points(left_counts), right.to_points(right_counts))
    linked = np.flatnonzero(n_links > 0)
    return linked, n_links[linked], roots[linked]
