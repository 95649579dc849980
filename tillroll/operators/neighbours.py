"""A distributed k-nearest-neighbour join that broadcasts neither side.

1. A k-d tree, fitted on a bounded sample, partitions space into cells with similar point counts.
2. Each query searches the cell containing it (its home cell). The k-th distance found there
   bounds its search radius.
3. It then probes only the other cells whose bounding box intersects that radius, nearest first.
   If there are many, it probes them in rounds of increasing size, tightening the radius after each.
4. A top-k window merges the candidates from all probes.

Each task processes a block of bounded size: a cell's points are split into shards, and its
queries into slices. Bounding-box pruning is ineffective for high-dimensional vectors, so those
use a single cell and compare every query slice with every point shard, also in rounds.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.concurrency import run_concurrently
from tillroll.operators.frames import aggregate, derive
from tillroll.operators.joins import shuffle_partitions
from tillroll.operators.kdtree import BoundingBoxes, KdTree, PointIndex
from tillroll.scratch import materialize

# Limit on cells times dimensions. This bounds the sample, the tree and the per-cell tables.
MAX_INDEX_VALUES = 1 << 20
SAMPLE_ROWS_PER_CELL = 16
QUERIES_PER_CHUNK = 4096
WAVE_GROWTH = 8
MAX_BOXED_DIMENSIONS = 16
# Approximate search is tuned on about this many queries, with a safety margin in standard errors.
TUNING_QUERIES = 2000
TUNING_MARGIN = 5

SearchFunction = Callable[[pa.Table, pa.Table], pa.Table]


@dataclass(frozen=True)
class BlockLimits:
    """Minimum points per cell, maximum values per side of a task, and first probe round size."""

    min_cell_rows: int = 500
    max_values: int = 1_000_000
    first_wave_cells: int = 16


@dataclass(frozen=True)
class _PartitionedPoints:
    """Points with an assigned ``cell``, and the per-task limits on points and queries."""

    points: DataFrame
    shard_rows: int
    slice_rows: int

    def visit(
        self,
        probes: DataFrame,
        shard_condition: str,
        search: SearchFunction,
        schema: str,
    ) -> DataFrame:
        """Run ``search`` on each pair of query slice and selected point shard within a cell."""
        slices = aggregate(
            probes, ["cell"], slices=f"int(ceil(count(*) / {self.slice_rows}))"
        )
        # Safe to broadcast: one row per cell, bounded by MAX_INDEX_VALUES.
        layout = F.broadcast(self._shards().join(slices, "cell"))
        sliced_queries = derive(
            probes.join(layout, "cell"),
            slice="pmod(hash(id, 1), slices)",
            shard="explode(sequence(0, shards - 1))",
        ).where(shard_condition)
        sharded_points = derive(
            self.points.join(layout, "cell"),
            shard="pmod(hash(id, 2), shards)",
            slice="explode(sequence(0, slices - 1))",
        )
        # The search is CPU-heavy for its input size, so fix the task count to prevent coalescing.
        tasks = 2 * shuffle_partitions(probes)
        block_keys = ["cell", "shard", "slice"]
        left, right = (
            side.drop("shards", "slices")
            .repartition(tasks, *block_keys)
            .groupBy(*block_keys)
            for side in (sliced_queries, sharded_points)
        )
        return left.cogroup(right).applyInArrow(search, schema)

    def _shards(self) -> DataFrame:
        return aggregate(
            self.points, ["cell"], shards=f"int(ceil(count(*) / {self.shard_rows}))"
        )


def nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    dimensions: int,
    recall: float = 1.0,
    limits: BlockLimits = BlockLimits(),
) -> DataFrame:
    """Return each query's ``k`` nearest points by Euclidean distance, breaking ties by lowest id.

    Both sides have a unique bigint ``id``, a finite array<double> ``vector``, a ``label`` of any
    type and an int ``fold``; a query never matches a point in its own fold. The result has
    ``id``, ``label``, ``neighbour_rank``, ``neighbour_id``, ``neighbour_label`` and ``distance``.

    With ``recall`` below 1, step 3 probes only within a fraction of the radius: the smallest
    fraction that achieves the target recall on a sample of the queries.
    """
    block_rows = max(limits.max_values // dimensions, 1)
    if dimensions > MAX_BOXED_DIMENSIONS:
        candidates = _search_all_blocks(queries, points, k, block_rows, limits)
        return derive(_select_top_k(candidates, k), distance="sqrt(squared)").drop(
            "squared"
        )

    num_points = points.count()
    # Keep cells small enough to use every core and to stay well within the block size.
    target_rows = max(
        num_points // (2 * shuffle_partitions(points)), limits.min_cell_rows
    )
    tree = _fit_cells(
        points, num_points, dimensions, max(min(target_rows, block_rows // 4), 1)
    )
    points, queries = run_concurrently(
        points.sparkSession,
        lambda: materialize(
            _with_cell(_drop_excess_duplicates(points, k), tree, dimensions)
        ),
        lambda: materialize(_with_cell(queries, tree, dimensions)),
    )
    cells = _PartitionedPoints(points, block_rows, min(2 * target_rows, block_rows))
    boxes = _compute_cell_boxes(points, tree, dimensions)

    home_results = cells.visit(
        derive(queries, radius="double('inf')"),
        "shard = 0",
        lambda query_slice, point_shard: _search_home_cell(
            query_slice, point_shard, k, boxes
        ),
        f"{queries.schema.toDDL()}, {_candidates_column_ddl(points)},"
        " radius double, probes array<struct<gap:double, cell:int>>",
    )
    home_results = materialize(home_results.withColumnRenamed("cell", "home"))

    pending = home_results
    if recall < 1:
        probe_ratio = _tune_probe_ratio(home_results, points, k, recall)
        probe_filter = (
            f"probe -> {_radius_fraction_expr('probe.gap')} <= {probe_ratio!r}D"
        )
        pending = derive(home_results, probes=f"filter(probes, {probe_filter})")
    candidates = home_results.select("id", "label", "found")
    ranked = _select_top_k(
        _probe_in_waves(cells, pending, candidates, k, limits.first_wave_cells), k
    )
    return derive(ranked, distance="sqrt(squared)").drop("squared")


def _fit_cells(
    points: DataFrame, num_points: int, dimensions: int, cell_rows: int
) -> KdTree:
    num_cells = min(num_points // cell_rows, MAX_INDEX_VALUES // dimensions)
    if num_cells < 2:
        return KdTree.fit(np.empty((0, dimensions)), 1)
    sample_size = num_cells * SAMPLE_ROWS_PER_CELL
    sample_df = points.select("vector").sample(
        min(sample_size / num_points, 1.0), seed=0
    )
    sample = sample_df.limit(2 * sample_size).toArrow()
    return KdTree.fit(
        np.unique(_to_matrix(sample["vector"], dimensions), axis=0), num_cells
    )


def _drop_excess_duplicates(points: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` lowest ids per vector and fold; other duplicates can never be neighbours."""
    ranked = derive(
        points, twin="row_number() OVER (PARTITION BY vector, fold ORDER BY id)"
    )
    return ranked.where(f"twin <= {k}").drop("twin")


def _with_cell(rows: DataFrame, tree: KdTree, dimensions: int) -> DataFrame:
    @F.arrow_udf("int")
    def locate(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.locate(_to_matrix(vectors, dimensions)), pa.int32())

    return rows.select("id", "vector", "label", "fold", locate("vector").alias("cell"))


def _compute_cell_boxes(
    points: DataFrame, tree: KdTree, dimensions: int
) -> BoundingBoxes:
    bound_exprs = {
        agg: f"array({', '.join(f'{agg}(vector[{axis}])' for axis in range(dimensions))})"
        for agg in ("min", "max")
    }
    cells = aggregate(points, ["cell"], **bound_exprs).toArrow()
    lows, highs = (_to_matrix(cells[agg], dimensions) for agg in bound_exprs)
    return BoundingBoxes(tree, cells["cell"].to_numpy(), lows, highs)


def _search_all_blocks(
    queries: DataFrame, points: DataFrame, k: int, block_rows: int, limits: BlockLimits
) -> DataFrame:
    """Compare every query slice with every point shard and return the candidate neighbours.

    Each round searches a larger random subset of the points. The radius from earlier rounds
    limits a query's new candidates to a small multiple of ``k``, regardless of the shard count.
    """
    points = materialize(derive(_drop_excess_duplicates(points, k), cell="0"))
    single_cell_queries = queries.selectExpr(
        "id", "vector", "label", "fold", "0 AS cell"
    )
    queries = materialize(derive(single_cell_queries, radius="double('inf')"))
    num_shards = math.ceil(points.count() / block_rows)
    # All points are replicated per slice, so use only enough slices to keep the cores busy.
    cores = points.sparkSession.sparkContext.defaultParallelism
    num_slices = math.ceil(2 * cores / min(num_shards or 1, limits.first_wave_cells))
    target_rows = max(math.ceil(queries.count() / num_slices), limits.min_cell_rows)
    bucket = F.expr(f"pmod(hash(id, 3), {num_shards or 1})")
    candidates = None
    offset = 0
    round_size = limits.first_wave_cells
    while True:
        round_points = points.where(bucket.between(offset, offset + round_size - 1))
        blocks = _PartitionedPoints(
            round_points, block_rows, min(target_rows, block_rows)
        )
        new_candidates = blocks.visit(
            queries,
            "true",
            lambda query_slice, point_shard: _search_probed_cell(
                query_slice, point_shard, k
            ),
            f"{queries.select('id', 'label').schema.toDDL()}, {_candidates_column_ddl(points)}",
        )
        offset = offset + round_size
        round_size = round_size * WAVE_GROWTH
        candidates = candidates.union(new_candidates) if candidates else new_candidates
        if offset >= num_shards:
            return candidates
        candidates = materialize(candidates)
        queries = materialize(_tighten_radius(queries, candidates, k))


def _tune_probe_ratio(
    home_results: DataFrame, points: DataFrame, k: int, recall: float
) -> float:
    """Estimate the fraction of the search radius to probe in order to achieve the target recall.

    A bounded sample of queries is sent to each task, so the points are searched without a shuffle.
    """
    modulus = max(math.ceil(home_results.count() / TUNING_QUERIES), 1)
    sample = materialize(
        home_results.where(f"pmod(xxhash64(id), {modulus}) = 0").drop("found")
    )
    sample_queries = sample.drop("probes").toArrow()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _search_probed_cell(
                sample_queries, pa.table(batch), k
            ).to_batches()

    labelled = derive(points, label="cell")
    schema = f"{sample.select('id', 'label').schema.toDDL()}, {_candidates_column_ddl(labelled)}"
    ground_truth = _select_top_k(labelled.mapInArrow(search, schema), k).join(
        sample, "id"
    )
    box_dist = "filter(probes, probe -> probe.cell = neighbour_label)[0].gap"
    required = ground_truth.selectExpr(
        "id", f"{_radius_fraction_expr(box_dist)} AS share"
    ).toArrow()
    if not len(required):
        return 1.0
    ratios = required["share"].to_numpy()
    _, rows = np.unique(required["id"], return_inverse=True)
    recalls = np.bincount(rows, ratios <= np.quantile(ratios, recall)) / np.bincount(
        rows
    )
    adjusted_recall = min(
        recall + TUNING_MARGIN * recalls.std() / math.sqrt(len(recalls)), 1
    )
    return float(np.quantile(ratios, adjusted_recall, method="higher"))


def _radius_fraction_expr(box_dist: str) -> str:
    """Return SQL for the distance to a cell's bounding box as a fraction of the search radius.

    This is 0 for the home cell, and for every cell while a query has fewer than ``k`` candidates.
    """
    return f"coalesce(try_divide({box_dist}, radius), 0)"


def _tighten_radius(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Shrink each query's radius to the distance of its ``k``-th nearest candidate so far."""
    top_k = _select_top_k(candidates.join(queries, "id", "left_semi"), k)
    kth_nearest = top_k.where(f"neighbour_rank = {k}").select("id", "squared")
    joined = queries.join(kth_nearest, "id", "left")
    return derive(joined, radius="nvl(squared, radius)").drop("squared")


def _probe_in_waves(
    cells: _PartitionedPoints,
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    round_size: int,
) -> DataFrame:
    """Probe each query's remaining cells in rounds and add the results to ``candidates``."""
    while True:
        probes = derive(queries, cell=f"explode(slice(probes.cell, 1, {round_size}))")
        new_candidates = cells.visit(
            probes.select("id", "vector", "label", "fold", "radius", "home", "cell"),
            "cell != home OR shard > 0",
            lambda query_slice, point_shard: _search_probed_cell(
                query_slice, point_shard, k
            ),
            candidates.schema.toDDL(),
        )
        pending = queries.where(f"size(probes) > {round_size}").drop("found")
        if pending.isEmpty():
            return candidates.union(new_candidates)
        candidates = candidates.union(materialize(new_candidates))
        remaining = (
            f"filter(probes, (probe, at) -> at >= {round_size} AND probe.gap <= radius)"
        )
        queries = materialize(
            derive(_tighten_radius(pending, candidates, k), probes=remaining)
        )
        round_size *= WAVE_GROWTH


def _candidates_column_ddl(points: DataFrame) -> str:
    dtype = points.schema["label"].dataType.simpleString()
    return f"found array<struct<squared:double, neighbour_id:bigint, neighbour_label:{dtype}>>"


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    ranked = derive(
        candidates.selectExpr("id", "label", "inline(found)"),
        neighbour_rank="row_number() OVER (PARTITION BY id ORDER BY squared, neighbour_id)",
    )
    return ranked.where(f"neighbour_rank <= {k}")


def _search_home_cell(
    queries: pa.Table, points: pa.Table, k: int, boxes: BoundingBoxes
) -> pa.Table:
    """Add each query's home-cell candidates, search radius and cells to probe (nearest first)."""
    results = []
    for chunk, vectors, rows, squared_dists, candidates in _search_chunks(
        queries, points, k
    ):
        radii = np.zeros(len(chunk))
        np.maximum.at(radii, rows, squared_dists)
        radii[np.bincount(rows, minlength=len(chunk)) < k] = np.inf
        query_rows, cells, box_dists = boxes.within(vectors, radii)
        probes = pa.StructArray.from_arrays(
            [box_dists, cells.astype(np.int32)], ["gap", "cell"]
        )
        result_columns = {
            "found": candidates,
            "radius": radii,
            "probes": _group_into_lists(
                query_rows, probes.take(np.lexsort((box_dists, query_rows))), len(chunk)
            ),
        }
        query_columns = {
            name: chunk[name] for name in ("id", "vector", "label", "fold", "cell")
        }
        results.append(pa.table(query_columns | result_columns))
    return pa.concat_tables(results) if results else pa.table({})


def _search_probed_cell(queries: pa.Table, points: pa.Table, k: int) -> pa.Table:
    """Return the candidates within each query's radius, omitting queries that have none."""
    results = [
        chunk.select(["id", "label"])
        .append_column("found", candidates)
        .take(np.unique(rows))
        for chunk, _, rows, _, candidates in _search_chunks(queries, points, k)
    ]
    return pa.concat_tables(results) if results else pa.table({})


def _search_chunks(queries: pa.Table, points: pa.Table, k: int) -> Iterator[tuple]:
    """Run the nearest-neighbour search one chunk of queries at a time.

    Yields the chunk, its vectors, each candidate's query row and squared distance, and the
    candidates grouped into one list per query.
    """
    if not len(queries):
        return
    dimensions = len(queries["vector"][0])
    points = points.sort_by("id")
    ids = points["id"].combine_chunks()
    labels = points["label"].combine_chunks()
    index = PointIndex(
        _to_matrix(points["vector"], dimensions), points["fold"].to_numpy()
    )
    # Sort nearby queries into the same chunk, so that each leaf is searched by few chunks.
    queries = queries.take(
        np.argsort(index.tree.locate(_to_matrix(queries["vector"], dimensions)))
    )
    for start in range(0, len(queries), QUERIES_PER_CHUNK):
        chunk = queries.slice(start, QUERIES_PER_CHUNK)
        vectors = _to_matrix(chunk["vector"], dimensions)
        rows, matches, squared_dists = index.nearest(
            vectors, chunk["fold"].to_numpy(), chunk["radius"].to_numpy(), k
        )
        candidates = pa.StructArray.from_arrays(
            [squared_dists, ids.take(matches), labels.take(matches)],
            ["squared", "neighbour_id", "neighbour_label"],
        )
        yield chunk, vectors, rows, squared_dists, _group_into_lists(
            rows, candidates, len(chunk)
        )


def _group_into_lists(rows: np.ndarray, values: pa.Array, length: int) -> pa.ListArray:
    """Group values into one list per row. The input must be sorted by row."""
    offsets = np.searchsorted(rows, np.arange(length + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(-1, dimensions)
