"""Exact top-k search by inner product, with cover trees on both queries and data.

The top level of the trees is distributed: well-separated pivots partition the space into cells,
and large cells are split into blocks of bounded size. Each query first searches one block of its
own cell, which gives a lower bound (`floor`) on its k-th score. It is then routed only to cells
whose covering radius allows a score that high, and a dual-tree search prunes within each block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.arrays import lengths_to_row_indices, concat_ranges
from farehouse.llm.corpus import (
    materialize_with_row_ids,
    sample_by_hash,
    get_shuffle_partitions,
    hash_bucket,
    stored,
)
from farehouse.llm.cover_tree import (
    NO_SCORE,
    DualTreeSearch,
    euclidean_distances,
    compute_score_upper_bounds,
)
from farehouse.operators.ranking import top_n_per_group

_MAX_CELLS = 512
_PIVOT_SAMPLE_SIZE = 4096
_ROUTING_BATCH_SIZE = 20_000


def quantise(embedding: Column | str, scale: int) -> Column:
    """Map each component x to floor(scale * x), or null if x is null, non-finite or too large."""

    def quantise_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    return F.transform(embedding, quantise_component)


def find_top_k_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, block_rows: int = 4096
) -> DataFrame:
    """Return up to `k` top-scoring vectors per query as `query_id, rank, vec_id, score`.

    Both inputs need `vec_id` and an integer `vector`; other columns are ignored. Ties are broken
    by the smaller id, and a query never matches its own id. Shorter vectors are zero-padded, and
    duplicate rows are treated as separate rows. A row is dropped if its id, its vector or any
    component is null, or if its norm is so large that a score could overflow 64 bits.
    `block_rows` is the approximate number of queries, and of vectors, per task; it does not
    affect the result.
    """
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    num_vectors, dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    pivots = _select_pivots(
        vectors, min(math.ceil(num_vectors / block_rows), _MAX_CELLS), dim or 1
    )
    vectors = materialize_with_row_ids(_with_cell(vectors, pivots), "row")
    queries = materialize_with_row_ids(
        _with_cell(queries, pivots).drop("distance"), "query"
    )

    radii = np.zeros(len(pivots))
    block_counts = np.zeros(len(pivots), np.int64)
    cell_stats = vectors.groupBy("cell").agg(F.count("*"), F.max("distance"))
    for cell, row_count, radius in cell_stats.collect():
        radii[cell], block_counts[cell] = radius, math.ceil(row_count / block_rows)
    num_blocks = F.get(
        F.lit(np.maximum(block_counts, 1).tolist()), F.col("cell").cast("int")
    )
    vectors = vectors.withColumn("block", hash_bucket(num_blocks, "row")).drop(
        "row", "distance"
    )

    initial_probes = queries.withColumns(
        {"block": hash_bucket(num_blocks, "query"), "floor": F.lit(int(NO_SCORE))}
    )
    lower_bounds = (
        _search_blocks(initial_probes, vectors, k, block_rows)
        .groupBy("query")
        .agg(F.when(F.count("*") == k, F.min("score")).alias("floor"))
    )
    bounded_queries = stored(queries.drop("cell").join(lower_bounds, "query", "left"))
    candidates = _search_blocks(
        _route_queries(bounded_queries, pivots, radii, block_counts),
        vectors,
        k,
        block_rows,
    )
    top_k = top_n_per_group(
        candidates, ["query"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return df.filter(F.col("vec_id").isNotNull() & (squared_norm < 9.2e18))


def _to_matrix(column: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded or truncated to `dim` columns."""
    lengths = pc.list_value_length(column).to_numpy()
    matrix = np.zeros((len(column), max(dim, lengths.max(initial=0))), np.int64)
    matrix[lengths_to_row_indices(lengths), concat_ranges(0, lengths)] = (
        pc.list_flatten(column).to_numpy()
    )
    return matrix[:, :dim]


def _select_pivots(vectors: DataFrame, max_pivots: int, dim: int) -> np.ndarray:
    """Select pivots by farthest-first traversal of a bounded sample. They affect only speed."""
    sample = (
        sample_by_hash(vectors.select("vector"), "vector", _PIVOT_SAMPLE_SIZE)
        .distinct()
        .toArrow()
    )
    if not len(sample):
        return np.zeros((1, dim))
    points = _to_matrix(sample["vector"], dim).astype(np.float64)
    pivot_indices = [0]
    min_distances = euclidean_distances(points, points[0])
    while len(pivot_indices) < max_pivots and min_distances.any():
        pivot_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, euclidean_distances(points, points[pivot_indices[-1]])
        )
    return points[pivot_indices]


def _with_cell(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_matrix(batch["vector"], pivots.shape[1]).astype(np.float64)
            cell_ids = ((pivots**2).sum(axis=1) - 2 * points @ pivots.T).argmin(axis=1)
            batch = batch.append_column("cell", pa.array(cell_ids))
            yield batch.append_column(
                "distance", pa.array(euclidean_distances(points, pivots[cell_ids]))
            )

    return df.mapInArrow(
        assign_cells, "vec_id long, vector array<long>, cell long, distance double"
    )


def _route_queries(
    queries: DataFrame, pivots: np.ndarray, radii: np.ndarray, block_counts: np.ndarray
) -> DataFrame:
    """Replicate each query to every block of the cells whose upper bound reaches its `floor`."""

    def route_to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lower_bounds = batch["floor"].fill_null(NO_SCORE)
            batch = batch.select(["vec_id", "vector", "query"]).append_column(
                "floor", lower_bounds
            )
            points = _to_matrix(batch["vector"], pivots.shape[1]).astype(np.float64)
            upper_bounds = compute_score_upper_bounds(
                points, np.zeros(len(points)), pivots, radii
            )
            row_idx, cell_ids = np.nonzero(
                (upper_bounds >= lower_bounds.to_numpy()[:, None]) & (block_counts > 0)
            )
            for start in range(0, len(row_idx), _ROUTING_BATCH_SIZE):
                chunk = slice(start, start + _ROUTING_BATCH_SIZE)
                routed = batch.take(row_idx[chunk]).append_column(
                    "cell", pa.array(cell_ids[chunk])
                )
                yield routed.append_column(
                    "blocks", pa.array(block_counts[cell_ids[chunk]])
                )

    schema = "vec_id long, vector array<long>, query long, floor long, cell long, blocks long"
    # Repartition first, since a few queries can fan out into a very large number of rows.
    queries = queries.repartition(get_shuffle_partitions(queries.sparkSession), "query")
    exploded_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        queries.mapInArrow(route_to_cells, schema)
        .withColumn("block", exploded_block)
        .drop("blocks")
    )


def _search_blocks(
    probes: DataFrame, vectors: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Return the top `k` matches for each query in each block it probes.

    To handle skew, queries are salted by `turn` and hot blocks are replicated once per salt value.
    """

    def search_block(queries: pa.Table, data: pa.Table) -> pa.Table:
        column_names = ["query", "query_id", "vec_id", "score"]
        if not (len(queries) and len(data)):
            return pa.table(
                [pa.array([], pa.int64())] * len(column_names), column_names
            )
        dim = max(pc.max(pc.list_value_length(data["vector"])).as_py(), 1)
        result = DualTreeSearch(
            queries["vec_id"].to_numpy(),
            _to_matrix(queries["vector"], dim),
            queries["floor"].to_numpy(),
            data["vec_id"].to_numpy(),
            _to_matrix(data["vector"], dim),
            k,
        )
        hit_idx = np.nonzero(result.scores > NO_SCORE)
        matched_queries = queries.select(["query", "vec_id"]).take(hit_idx[0])
        return pa.table(
            [*matched_queries.columns, result.ids[hit_idx], result.scores[hit_idx]],
            column_names,
        )

    block_keys = ["cell", "block"]
    salt_counts = stored(
        probes.groupBy(*block_keys).agg(
            F.ceil(F.count("*") / block_rows).alias("turns")
        )
    )
    query_side = probes.join(salt_counts, block_keys).withColumn(
        "turn", hash_bucket(F.col("turns"), "query", "block")
    )
    exploded_salt = F.explode(F.sequence(F.lit(0), F.col("turns") - 1))
    vector_side = vectors.join(salt_counts, block_keys).withColumn(
        "turn", exploded_salt
    )
    num_partitions = get_shuffle_partitions(probes.sparkSession)
    query_side, vector_side = (
        side.drop("turns")
        .repartition(num_partitions, *block_keys, "turn")
        .groupBy(*block_keys, "turn")
        for side in (query_side, vector_side)
    )
    schema = "query long, query_id long, vec_id long, score long"
    return query_side.cogroup(vector_side).applyInArrow(search_block, schema)
