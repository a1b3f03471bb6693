"""Approximate nearest neighbour search by inner product, using learned partitions.

The k-NN graph of a sample is split into balanced partitions with few cut edges, and a small neural
network (the router) is trained to predict a vector's partition (Dong, Indyk, Razenshteyn and
Wagner, 2020). The router assigns each vector to one partition and routes each query to its most
probable partitions, where candidates are reranked by exact score.

A bounded sample limits how many partitions one router can learn. When more are needed, partitions
are split recursively, each in its own task and from its own sample. Only the root router passes
through the driver. The others stay in a DataFrame and are cogrouped with the vectors they route.

Rows are excluded if `vec_id` is null, or if `embedding` is null, all zeros or contains a null or
non-finite component. Rows are deduplicated by id, keeping the greatest vector. Shorter vectors are
treated as zero-padded. Other columns are dropped.
"""

from __future__ import annotations

import io
import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger.llm.common import (
    bounded_sample,
    minimise_with_adam,
    prepare_workers,
    l2_normalise,
)
from lapledger.storage import ensure_checkpoint_dir

DEFAULT_TOP_K = 20
QUERY_ID_STRIDE = 20

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double, part int"
_ROUTES_TYPE = "array<struct<cost: double, part: int>>"
_QUERY_BATCH_SIZE = 128
_ROUTING_BATCH_SIZE = 4_096

_SPECTRAL_PASSES = 40
_REFINING_PASSES = 10
_HIDDEN_UNITS = 128
_BATCH_ROWS = 256
_TRAINING_STEPS = 800


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all rows for the neighbours of those whose id is a multiple of `QUERY_ID_STRIDE`."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    queries = embeddings.filter(F.col("vec_id") % QUERY_ID_STRIDE == 0)

    index = build_index(embeddings)
    probes = probes_for_recall(index, queries, DEFAULT_TOP_K, recall=0.95)
    return search(index, queries, DEFAULT_TOP_K, probes)


@dataclass(frozen=True)
class Router:
    """A classifier with one hidden layer that predicts a partition from a normalised vector."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and the logits."""
        activations = np.maximum(inputs @ self.hidden + self.hidden_bias, 0)
        return activations, activations @ self.output + self.output_bias

    def route(self, embeddings: pa.Array, probes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the costs and ids of each vector's `probes` most probable partitions, best first.

        A cost is the log odds of the best partition relative to this one. Costs are additive across
        levels and the best child inherits its parent's cost, so keeping only `probes` routes per
        level still finds the lowest-cost routes overall.
        """
        _, logits = self.forward(
            _normalise_vectors(_to_padded_matrix(embeddings, len(self.hidden)))
        )
        part_ids = np.argsort(-logits, axis=1, kind="stable")[:, :probes]
        top_logits = np.take_along_axis(logits, part_ids, axis=1)
        return top_logits[:, :1] - top_logits, part_ids

    def to_bytes(self) -> bytes:
        """Serialise the weights for storage in a binary column."""
        buffer = io.BytesIO()
        np.savez(buffer, *astuple(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Router:
        """Deserialise a router written by `to_bytes`."""
        return cls(*np.load(io.BytesIO(data)).values())


@dataclass(frozen=True)
class IndexLevel:
    """An index level that splits `parents` partitions into `parts`, with one router per parent."""

    routers: DataFrame
    parents: int
    parts: int


@dataclass(frozen=True)
class VectorIndex:
    """The valid `vectors` labelled by `part`, the router hierarchy and the partition `sizes`."""

    vectors: DataFrame
    router: Router
    levels: Sequence[IndexLevel]
    sizes: list[int]


def build_index(
    vectors: DataFrame,
    partitions: int | None = None,
    sample_rows: int = 16_384,
    degree: int = 20,
    seed: int = 0,
) -> VectorIndex:
    """Build an index of `vectors` with exactly `partitions` learned partitions.

    By default, the partition count grows with the square root of the row count. Each router is
    trained on a k-NN graph of at most `sample_rows` vectors with `degree` neighbours each. It needs
    `degree` vectors per partition, so levels are added beyond `sample_rows // degree` partitions.
    If there are too few vectors to fill every partition, some remain empty.
    """
    if min(1 if partitions is None else partitions, sample_rows, degree) < 1:
        raise ValueError("partitions, sample_rows and degree must be at least 1")
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    prepare_workers(spark)
    valid_vectors = _clean_vectors(vectors).checkpoint()
    num_rows, dim = valid_vectors.agg(
        F.count("*"), F.greatest(F.max(F.size("embedding")), F.lit(1))
    ).first()
    partitions = partitions or max(
        min(math.ceil(num_rows**0.5 / 4), num_rows // degree), 1
    )
    part_counts = _parts_per_level(partitions, max(sample_rows // degree, 2))

    sample = bounded_sample(valid_vectors, sample_rows, "vec_id", F.lit(seed)).toArrow()
    router = _fit_router(
        _to_padded_matrix(sample["embedding"], dim),
        part_counts[0],
        degree,
        [seed],
        spark,
    )
    indexed = valid_vectors.withColumn(
        "part", _predict_routes(router, 1)[0].part
    ).checkpoint()
    levels = []
    for num_parents, num_parts in pairwise(part_counts):
        samples = _sample_each_part(
            indexed, num_parents, sample_rows, F.xxhash64(F.lit([seed, num_parts]))
        )
        levels.append(_fit_level(samples, num_parents, num_parts, dim, degree, seed))
        current_routes = F.array(F.struct(F.lit(0.0).alias("cost"), "part"))
        routed = _route_to_next_level(
            indexed.withColumn("routes", current_routes), levels[-1], probes=1
        )
        indexed = (
            routed.withColumn("part", F.col("routes")[0].part)
            .drop("routes")
            .checkpoint()
        )
    return VectorIndex(indexed, router, levels, _part_sizes(indexed, partitions))


def route_queries(index: VectorIndex, queries: DataFrame, probes: int) -> DataFrame:
    """Return each valid query with `routes` to its top `probes` partitions, most probable first."""
    routed = (
        _clean_vectors(queries)
        .withColumn("routes", _predict_routes(index.router, probes))
        .checkpoint()
    )
    top_routes = F.slice(F.sort_array(F.flatten(F.collect_list("routes"))), 1, probes)
    for level in index.levels:
        routed = (
            _route_to_next_level(routed, level, probes)
            .groupBy("vec_id")
            .agg(F.first("embedding").alias("embedding"), top_routes.alias("routes"))
            .checkpoint()
        )
    return routed


def search(
    index: VectorIndex, queries: DataFrame, k: int, probes: int, tile_rows: int = 16_384
) -> DataFrame:
    """Find each query's top `k` matches in its `probes` most probable partitions.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`, the inner product in double
    precision. Ties go to the smaller id, and a query never matches the row with its own id. The
    result is empty if there are no valid queries or no other vectors in the index.

    To handle skew, each partition is split into shards and its queries into blocks, both of at most
    about `tile_rows` rows. The (shard, block) pairs are then distributed across tasks.
    """
    if k < 1 or probes < 1:
        raise ValueError("k and probes must be at least 1")
    routed = route_queries(index, queries, probes).select(
        "vec_id", "embedding", F.explode("routes.part").alias("part")
    )
    num_shards = _slice_count(index.sizes, tile_rows)
    num_blocks = _slice_count(_part_sizes(routed, len(index.sizes)), tile_rows)
    shuffle_partitions = int(
        queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tile_cols = ["part", "shard", "block"]
    query_blocks = (
        routed.withColumn("block", F.pmod(F.hash("vec_id"), num_blocks))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), num_shards - 1)))
        .repartition(shuffle_partitions, *tile_cols)
        .groupBy(*tile_cols)
    )
    vector_shards = (
        index.vectors.withColumn("shard", F.pmod(F.hash("vec_id"), num_shards))
        .withColumn("block", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .repartition(shuffle_partitions, *tile_cols)
        .groupBy(*tile_cols)
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        query_blocks.cogroup(vector_shards)
        .applyInArrow(lambda block, shard: _rerank(block, shard, k), _MATCH_SCHEMA)
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def recall_curve(
    index: VectorIndex, queries: DataFrame, k: int, sample_rows: int = 256
) -> np.ndarray:
    """Return the recall of `search` against brute force for every probe count, starting at 1.

    Recall is measured on at most `sample_rows` queries, in a single full scan of the index.
    """
    sampled_queries = bounded_sample(
        _clean_vectors(queries), sample_rows, "vec_id", F.lit("recall")
    ).checkpoint()
    query_table = sampled_queries.toArrow()
    num_parts = len(index.sizes)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rerank(query_table, pa.table(batch), k).to_batches()

    routes = route_queries(index, sampled_queries, num_parts).select(
        "vec_id", "routes.part"
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ground_truth = (
        index.vectors.mapInArrow(brute_force_search, _MATCH_SCHEMA)
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .join(routes.toDF("query_id", "parts").hint("merge"), "query_id")
        .select((F.array_position("parts", F.col("part")) - 1).alias("found_at"))
        .toArrow()
    )
    if not ground_truth.num_rows:
        return np.ones(num_parts)
    return (
        np.cumsum(np.bincount(ground_truth["found_at"], minlength=num_parts))
        / ground_truth.num_rows
    )


def probes_for_recall(
    index: VectorIndex, queries: DataFrame, k: int, recall: float
) -> int:
    """Return the fewest probes that reach `recall` and give any query `k` candidates, if available.

    Clustered vectors need few probes, while uniformly distributed vectors need most partitions.
    """
    for_recall = np.searchsorted(recall_curve(index, queries, k), recall)
    for_candidates = np.searchsorted(np.cumsum(sorted(index.sizes)), k + 1)
    return int(min(max(for_recall, for_candidates) + 1, len(index.sizes)))


def _parts_per_level(partitions: int, max_fanout: int) -> list[int]:
    """Return each level's partition count, reaching `partitions` at minimum depth, even fan-out."""
    depth = 1
    while max_fanout**depth < partitions:
        depth += 1
    fanout = min(math.ceil(partitions ** (1 / depth)), max_fanout)
    return [
        math.ceil(partitions / fanout**levels_below)
        for levels_below in reversed(range(depth))
    ]


def _child_parts(parent_id: int, num_parents: int, num_parts: int) -> range:
    """Return the range of child partition ids that belong to `parent_id`."""
    return range(
        parent_id * num_parts // num_parents, (parent_id + 1) * num_parts // num_parents
    )


def _sample_each_part(
    indexed: DataFrame, num_parts: int, sample_rows: int, seed: Column
) -> DataFrame:
    """Sample at most `sample_rows` vectors per partition.

    Partitions are prefiltered to about twice that size before the shuffle.
    """
    sample_key = F.shiftrightunsigned(F.xxhash64("vec_id", seed), 11) / 2.0**53
    return (
        indexed.filter(
            sample_key * _lookup_by_part(_part_sizes(indexed, num_parts))
            < 2 * sample_rows
        )
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("part").orderBy(sample_key))
        )
        .filter(F.col("place") <= sample_rows)
    )


def _fit_level(
    samples: DataFrame,
    num_parents: int,
    num_parts: int,
    dim: int,
    degree: int,
    seed: int,
) -> IndexLevel:
    """Fit one router per parent partition in parallel, each in the task that holds its sample."""

    def fit(sample: pa.Table) -> pa.Table:
        parent_id = sample["part"][0].as_py()
        vectors = _to_padded_matrix(sample.sort_by("place")["embedding"], dim)
        router = _fit_router(
            vectors,
            len(_child_parts(parent_id, num_parents, num_parts)),
            degree,
            [seed, parent_id],
        )
        return pa.table({"part": sample["part"][:1], "router": [router.to_bytes()]})

    grouped = samples.repartitionById(num_parents, "part").groupBy("part")
    return IndexLevel(
        grouped.applyInArrow(fit, "part int, router binary").checkpoint(),
        num_parents,
        num_parts,
    )


def _route_to_next_level(df: DataFrame, level: IndexLevel, probes: int) -> DataFrame:
    """Return one row per route in the checkpointed `df`, with its best next-level `routes`."""
    num_parents = level.parents
    num_parts = level.parts

    def route_to_children(vectors: pa.Table, routers: pa.Table) -> pa.Table:
        # A partition with no training vectors has no router, so default to its first child.
        costs = child_ids = np.zeros((vectors.num_rows, 1), np.int32)
        if vectors.num_rows:
            if routers.num_rows:
                router = Router.from_bytes(routers["router"][0].as_py())
                costs, child_ids = router.route(vectors["embedding"], probes)
            child_ids = (
                child_ids
                + _child_parts(vectors["part"][0].as_py(), num_parents, num_parts).start
            )
        routes = _routes_to_arrow(
            costs + vectors["cost"].to_numpy()[:, None], child_ids
        )
        return vectors.select(["vec_id", "embedding"]).append_column("routes", routes)

    exploded_routes = df.select("vec_id", "embedding", F.inline("routes"))
    num_slices = _slice_count(
        _part_sizes(exploded_routes, num_parents), _ROUTING_BATCH_SIZE
    )
    router_replicas = level.routers.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), num_slices - 1))
    )
    embedding_type = df.schema["embedding"].dataType.simpleString()
    return (
        exploded_routes.withColumn("slice", F.pmod(F.hash("vec_id"), num_slices))
        .groupBy("part", "slice")
        .cogroup(router_replicas.groupBy("part", "slice"))
        .applyInArrow(
            route_to_children,
            f"vec_id bigint, embedding {embedding_type}, routes {_ROUTES_TYPE}",
        )
    )


def _part_sizes(df: DataFrame, num_parts: int) -> list[int]:
    row_counts = dict(df.groupBy("part").count().collect())
    return [row_counts.get(part_id, 0) for part_id in range(num_parts)]


def _slice_count(sizes: list[int], max_rows: int) -> Column:
    """Return the number of slices for each row's partition.

    The target slice size is the smaller of `max_rows` and twice the mean partition size.
    """
    slice_size = max(min(max_rows, 2 * sum(sizes) / len(sizes)), 1)
    return _lookup_by_part([max(math.ceil(size / slice_size), 1) for size in sizes])


def _lookup_by_part(values: list[int]) -> Column:
    """Index `values` by each row's `part`. JSON encoding makes the list a single literal."""
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")[F.col("part")]


def _fit_router(
    sample: np.ndarray,
    num_parts: int,
    degree: int,
    seed: list[int],
    spark: SparkSession | None = None,
) -> Router:
    """Partition the k-NN graph of `sample` and train a router on the resulting labels.

    If `spark` is given, graph construction is distributed.
    """
    rng = np.random.default_rng(seed)
    router = Router(
        hidden=rng.normal(0, sample.shape[1] ** -0.5, (sample.shape[1], _HIDDEN_UNITS)),
        hidden_bias=np.zeros(_HIDDEN_UNITS),
        output=np.zeros((_HIDDEN_UNITS, num_parts)),
        output_bias=np.zeros(num_parts),
    )
    if num_parts > 1 and len(sample) > 1:
        graph = build_knn_graph(sample, min(degree, len(sample) - 1), spark)
        labels = partition_graph(graph, min(num_parts, len(sample)), rng)
        _train_router(router, _normalise_vectors(sample), labels[graph], rng)
    return router


def build_knn_graph(
    sample: np.ndarray, degree: int, spark: SparkSession | None
) -> np.ndarray:
    """Return the `degree` nearest other rows by inner product for each row of a bounded sample."""
    scaled = (sample / np.abs(sample).max()).astype(np.float32)
    if spark is None:
        return np.array(_nearest_rows(scaled, np.arange(len(sample)), degree))
    broadcast_sample = spark.sparkContext.broadcast(scaled)

    @F.arrow_udf("array<bigint>")
    def knn_udf(row_indices: pa.Array) -> pa.Array:
        return pa.array(
            _nearest_rows(broadcast_sample.value, row_indices.to_numpy(), degree)
        )

    graph = (
        spark.range(len(sample))
        .withColumn("neighbours", knn_udf("id"))
        .toArrow()
        .sort_by("id")
    )
    broadcast_sample.unpersist()
    return np.asarray(pc.list_flatten(graph["neighbours"])).reshape(-1, degree)


def _nearest_rows(
    sample: np.ndarray, row_indices: np.ndarray, degree: int
) -> list[np.ndarray]:
    neighbours = []
    for batch in np.array_split(row_indices, len(row_indices) // _QUERY_BATCH_SIZE + 1):
        scores = sample[batch] @ sample.T
        scores[np.arange(len(batch)), batch] = -np.inf
        neighbours.extend(np.sort(np.argpartition(scores, -degree)[:, -degree:]))
    return neighbours


def partition_graph(
    graph: np.ndarray, num_parts: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each node from `build_knn_graph` to a partition by balanced recursive bisection."""

    def split(edges: np.ndarray, num_nodes: int, num_parts: int) -> np.ndarray:
        labels = np.zeros(num_nodes, np.intp)
        if num_parts > 1:
            half = num_parts // 2
            is_upper = _bisect(edges, num_nodes, num_nodes * half // num_parts, rng)
            for mask, offset, count in (
                (~is_upper, 0, half),
                (is_upper, half, num_parts - half),
            ):
                subgraph_edges = (np.cumsum(mask) - 1)[
                    edges[:, mask[edges].all(axis=0)]
                ]
                labels[mask] = offset + split(subgraph_edges, int(mask.sum()), count)
        return labels

    edges = np.stack([np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()])
    return split(np.hstack([edges, edges[::-1]]), len(graph), num_parts)


def _bisect(
    edges: np.ndarray, num_nodes: int, lower_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Bisect the graph with few cut edges, returning a mask of all but `lower_size` nodes.

    Power iteration (repeatedly averaging random values over neighbours) approximates the graph's
    slowest-mixing eigenvector, and nodes are split by their rank along it. Label propagation then
    refines the cut, splitting by rank again after each pass to restore balance.
    """
    degrees = np.bincount(edges[0], minlength=num_nodes) + 1

    def average_neighbours(values: np.ndarray) -> np.ndarray:
        return (values + np.bincount(edges[0], values[edges[1]], num_nodes)) / degrees

    def split_by_rank(values: np.ndarray) -> np.ndarray:
        return np.argsort(np.argsort(values, kind="stable")) >= lower_size

    eigenvector = rng.normal(size=num_nodes)
    for _ in range(_SPECTRAL_PASSES):
        eigenvector = l2_normalise(average_neighbours(eigenvector - eigenvector.mean()))
    is_upper = split_by_rank(eigenvector)
    for _ in range(_REFINING_PASSES):
        is_upper = split_by_rank(average_neighbours(is_upper.astype(float)))
    return is_upper


def _train_router(
    router: Router,
    inputs: np.ndarray,
    neighbour_parts: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Train `router` in place on the partition distribution of each vector's neighbours.

    These soft labels cover the partitions that a search must probe.
    """

    def compute_gradients() -> list[np.ndarray]:
        batch = rng.integers(len(inputs), size=_BATCH_ROWS)
        activations, logits = router.forward(inputs[batch])
        grad_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        grad_logits /= grad_logits.sum(axis=1, keepdims=True)
        targets = (np.arange(_BATCH_ROWS)[:, None], neighbour_parts[batch])
        np.subtract.at(grad_logits, targets, 1 / neighbour_parts.shape[1])
        grad_hidden = grad_logits @ router.output.T * (activations > 0)
        return [
            inputs[batch].T @ grad_hidden,
            grad_hidden.sum(axis=0),
            activations.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    params = [router.hidden, router.hidden_bias, router.output, router.output_bias]
    minimise_with_adam(params, compute_gradients, _TRAINING_STEPS, rate=0.01)


def _clean_vectors(df: DataFrame) -> DataFrame:
    # Spark orders NaN above infinity, so one comparison excludes both.
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    return (
        df.filter(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists("embedding", lambda x: x != 0)
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
    )


def _predict_routes(router: Router, probes: int) -> Column:
    @F.arrow_udf(_ROUTES_TYPE)
    def route_udf(embeddings: pa.Array) -> pa.Array:
        return _routes_to_arrow(*router.route(embeddings, probes))

    return route_udf("embedding")


def _routes_to_arrow(costs: np.ndarray, part_ids: np.ndarray) -> pa.Array:
    fields = [pa.array(costs.ravel()), pa.array(part_ids.ravel().astype(np.int32))]
    offsets = np.arange(0, part_ids.size + 1, part_ids.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["cost", "part"])
    )


def _rerank(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` matches in `shard`, breaking ties by the smaller id.

    Rounding in a matrix product varies by element, so identical vectors could score differently.
    The product is used only to shortlist candidates, with a margin for floating-point error. Their
    scores are then recomputed with a fixed summation order.
    """
    matches = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
    if queries.num_rows and shard.num_rows:
        shard = shard.sort_by("vec_id")
        dim = pc.max(pc.list_value_length(shard["embedding"])).as_py()
        query_matrix = _to_padded_matrix(queries["embedding"], dim)
        shard_matrix = _to_padded_matrix(shard["embedding"], dim)
        query_ids = queries["vec_id"].to_numpy()
        vec_ids = shard["vec_id"].to_numpy()
        margins = (
            np.abs(query_matrix)
            @ np.abs(shard_matrix).max(axis=0)
            * 4
            * dim
            * np.finfo(float).eps
        )
        effective_k = min(k, len(shard_matrix))
        for start in range(0, len(query_matrix), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            not_self = query_ids[batch, None] != vec_ids
            approx_scores = np.where(
                not_self, query_matrix[batch] @ shard_matrix.T, -np.inf
            )
            thresholds = (
                np.partition(approx_scores, -effective_k, axis=1)[:, -effective_k]
                - margins[batch]
            )
            query_idx, vec_idx = np.nonzero(
                not_self & (approx_scores >= thresholds[:, None])
            )
            scores = sum(
                q[query_idx] * v[vec_idx]
                for q, v in zip(query_matrix[batch].T, shard_matrix.T)
            )
            order = np.lexsort((vec_idx, -scores, query_idx))
            top_k = order[
                np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
            ]
            matches.append((query_idx[top_k] + start, vec_idx[top_k], scores[top_k]))
    query_idx, vec_idx, scores = map(np.concatenate, zip(*matches))
    return pa.table(
        {
            "query_id": queries["vec_id"].take(query_idx),
            "vec_id": shard["vec_id"].take(vec_idx),
            "score": scores,
            "part": shard["part"].take(vec_idx),
        }
    )


def _to_padded_matrix(embeddings: pa.Array, dim: int) -> np.ndarray:
    """Convert `embeddings` to a float64 matrix, truncating or zero-padding each vector to `dim`."""
    truncated = pc.list_slice(embeddings, 0, dim)
    matrix = np.zeros((len(embeddings), dim))
    has_value = np.arange(dim) < np.asarray(pc.list_value_length(truncated))[:, None]
    matrix[has_value] = np.asarray(pc.list_flatten(truncated))
    return matrix


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit root mean square, avoiding overflow and underflow."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    return (
        l2_normalise(vectors / np.where(max_abs > 0, max_abs, 1))
        * vectors.shape[1] ** 0.5
    )
