"""Maximum inner product search using binary quantization (RaBitQ; Gao and Long, 2024).

Each vector's residual from the centroid is randomly rotated and stored as sign bits, along with
a scale factor that gives an unbiased inner product estimate and an error bound for that estimate.
Search estimates every score, then computes exact scores only for vectors whose upper bound reaches
the top-k threshold. Queries and vectors are cogrouped in bounded-size blocks; neither is broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm.arrays import pack_lists, unpack_lists
from tillroll.llm.columns import column
from tillroll.operators.frames import aggregate, derive, local_frame
from tillroll.operators.joins import shuffle_partitions
from tillroll.scratch import materialize

COMPONENTS_PER_BLOCK = 1 << 21
MAX_ESTIMATES_PER_BATCH = 1 << 20
# The top (factor * k) candidates by estimate are scored first to set the pruning threshold.
INITIAL_RERANK_FACTOR = 4

_TILE_KEY = ["query_block", "index_block"]
_AXES_SCHEMA = "axis int, centre double, rotation array<double>"


@dataclass(frozen=True)
class BitIndex:
    """RaBitQ index with ``rows`` of ``vec_id``, ``vector``, ``code``, ``scale`` and ``error``."""

    rows: DataFrame
    size: int
    centre: np.ndarray
    rotation: np.ndarray

    def save(self, path: str) -> None:
        """Write the index to a new directory so that it can be reused across applications."""
        axes = zip(
            range(len(self.centre)), self.centre.tolist(), self.rotation.tolist()
        )
        self.rows.write.parquet(f"{path}/rows")
        local_frame(self.rows.sparkSession, axes, _AXES_SCHEMA).write.parquet(
            f"{path}/axes"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BitIndex":
        """Load a saved index."""
        rows = spark.read.parquet(f"{path}/rows")
        axes = sorted(spark.read.parquet(f"{path}/axes").collect())
        rotation = np.array([axis.rotation for axis in axes]).reshape(
            -1, _code_bits(len(axes))
        )
        return cls(
            rows, rows.count(), np.array([axis.centre for axis in axes]), rotation
        )


def build_index(
    vectors: DataFrame,
    *,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> BitIndex:
    """Build an index of all valid vectors. The centroid is their mean, computed without sampling.

    Rows are dropped if the id is null, or if the vector is null, empty, zero, or has a null or
    non-finite component. Rows are deduplicated by id, keeping the greatest vector. Short vectors
    are zero-padded. Empty input returns an empty index; other columns are ignored.
    """
    valid_df = _filter_valid_vectors(vectors, id_col, vector_col)
    components = valid_df.selectExpr("posexplode(vector) AS (at, value)")
    sums = sorted(
        aggregate(components, ["at"], total="sum(value)", rows="count(*)").collect()
    )
    size = sums[0].rows if sums else 0
    centre = np.array([row.total / size for row in sums])
    bits = _code_bits(len(centre))
    orthogonal, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((bits, bits))
    )
    rotation = orthogonal[: len(centre)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rotated = (_to_matrix(batch["vector"], len(centre)) - centre) @ rotation
            norms = np.linalg.norm(rotated, axis=1)
            # Cosine similarity between each residual and its sign vector; 1 for a zero residual.
            cosines = np.ones_like(norms)
            np.divide(
                np.abs(rotated).sum(axis=1),
                norms * bits**0.5,
                out=cosines,
                where=norms > 0,
            )
            codes = np.packbits(rotated > 0, axis=1).ravel()
            columns = {
                "code": pack_lists(codes, np.arange(len(batch) + 1) * (bits // 8)),
                "scale": norms / cosines / bits**0.5,
                "error": norms / cosines * np.sqrt(np.abs(1 - cosines**2) / (bits - 1)),
            }
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "vector": batch["vector"], **columns}
            )

    code_schema = StructType.fromDDL("code binary, scale double, error double")
    rows = materialize(
        valid_df.mapInArrow(encode, StructType([*valid_df.schema, *code_schema]))
    )
    return BitIndex(rows, size, centre, rotation)


def search(
    index: BitIndex,
    queries: DataFrame,
    k: int,
    *,
    confidence: float = 1.9,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find the approximate top ``k`` neighbours of each query by inner product.

    Returns ``query_id``, ``rank``, ``vec_id`` and the exact ``score``. Self-matches by id are
    excluded, and a query gets fewer than ``k`` rows only if there are too few vectors. Ties go to
    the smaller id. ``confidence`` is the error bound in standard deviations: higher values improve
    recall but rerank more vectors. Queries are filtered and deduplicated as in ``build_index``.
    """
    queries = materialize(_filter_valid_vectors(queries, id_col, vector_col))
    centre, rotation = index.centre, index.rotation
    rows_per_block = max(COMPONENTS_PER_BLOCK // rotation.shape[1], 1)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    index_blocks = max(math.ceil(index.size / rows_per_block), 1)
    query_blocks = max(
        math.ceil(queries.count() / rows_per_block),
        math.ceil(parallelism / index_blocks),
    )

    def search_tile(query_table: pa.Table, index_table: pa.Table) -> pa.Table:
        block = _IndexBlock(index_table, centre, rotation)
        query_ids = query_table["vec_id"].to_numpy()
        results = list(
            block.search(
                query_ids, _to_matrix(query_table["vector"], len(centre)), k, confidence
            )
        )
        columns = {
            "query_id": query_ids,
            "vec_id": pa.array([ids for ids, _ in results], pa.list_(pa.int64())),
            "score": pa.array(
                [scores for _, scores in results], pa.list_(pa.float64())
            ),
        }
        return pa.table(columns)

    def group_by_tile(
        df: DataFrame, query_block_expr: str, index_block_expr: str
    ) -> GroupedData:
        num_partitions = max(shuffle_partitions(df), query_blocks * index_blocks)
        keyed = derive(df, query_block=query_block_expr, index_block=index_block_expr)
        return keyed.repartition(num_partitions, *_TILE_KEY).groupBy(*_TILE_KEY)

    query_groups = group_by_tile(
        queries, _hash_block_expr(query_blocks), _explode_blocks_expr(index_blocks)
    )
    index_groups = group_by_tile(
        index.rows, _explode_blocks_expr(query_blocks), _hash_block_expr(index_blocks)
    )
    candidates = query_groups.cogroup(index_groups).applyInArrow(
        search_tile, "query_id bigint, vec_id array<bigint>, score array<double>"
    )
    rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    ranked = derive(
        candidates.selectExpr("query_id", "inline(arrays_zip(vec_id, score))"),
        rank=rank_expr,
    )
    return ranked.where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


class _IndexBlock:
    """One block of the index, with its codes unpacked to +1/-1 for matrix multiplication."""

    def __init__(self, rows: pa.Table, centre: np.ndarray, rotation: np.ndarray):
        bits = np.unpackbits(unpack_lists(rows["code"], np.uint8)[0]).reshape(
            -1, rotation.shape[1]
        )
        self._signs = np.where(bits, np.float32(1), np.float32(-1))
        self._vectors = _to_matrix(rows["vector"], len(centre))
        self._ids = rows["vec_id"].to_numpy()
        self._scales = rows["scale"].to_numpy()
        self._errors = rows["error"].to_numpy()
        self._centre, self._rotation = centre, rotation

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, confidence: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids and scores of each query's top ``k`` matches in this block."""
        batch_size = max(MAX_ESTIMATES_PER_BATCH // max(len(self._ids), 1), 1)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            norms = np.linalg.norm(batch, axis=1, keepdims=True)
            directions = (batch @ self._rotation / norms).astype(np.float32)
            products = directions @ self._signs.T * self._scales
            estimates = products * norms + (batch @ self._centre)[:, None]
            upper_bounds = estimates + norms * (confidence * self._errors)
            for query_args in zip(
                query_ids[start : start + batch_size], batch, estimates, upper_bounds
            ):
                yield self._rerank(*query_args, k)

    def _rerank(
        self,
        query_id: int,
        query: np.ndarray,
        estimates: np.ndarray,
        upper_bounds: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.flatnonzero(self._ids != query_id)
        if len(rows) > INITIAL_RERANK_FACTOR * k:
            top_candidates = rows[
                np.argpartition(estimates[rows], -INITIAL_RERANK_FACTOR * k)[
                    -INITIAL_RERANK_FACTOR * k :
                ]
            ]
            is_pruned = upper_bounds < np.sort(self._scores(top_candidates, query))[-k]
            is_pruned[top_candidates] = False
            rows = rows[~is_pruned[rows]]
        ids = self._ids[rows]
        scores = self._scores(rows, query)
        top_k = np.lexsort((ids, -scores))[:k]
        return ids[top_k], scores[top_k]

    def _scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Compute exact scores row by row, since matmul may round identical vectors differently."""
        return (self._vectors[rows] * query).sum(axis=1)


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    df = vectors.select(
        column(id_col).cast("bigint").alias("vec_id"),
        column(vector_col).alias("vector"),
    )
    # NaN sorts above infinity, and a null component makes the condition null.
    is_finite = "forall(vector, value -> abs(value) < double('infinity'))"
    valid_df = df.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, value -> value != 0)"
    )
    return aggregate(valid_df, ["vec_id"], vector="max(vector)")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncating or zero-padding each row to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def _code_bits(dimensions: int) -> int:
    return 64 * max(math.ceil(dimensions / 64), 1)


def _hash_block_expr(num_blocks: int) -> str:
    return f"int(pmod(xxhash64(vec_id), {num_blocks}))"


def _explode_blocks_expr(num_blocks: int) -> str:
    return f"explode(sequence(0, {num_blocks - 1}))"
