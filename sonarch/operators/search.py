"""Exact similarity search over stored vectors: k nearest, cosine top-k, pairs, silhouette."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonarch.functions import l2_norm, row_minmax
from sonarch.operators import blocks
from sonarch.operators.near_blocks import near_block_rows
from sonarch.operators.ordering import top_k, with_ordinal
from sonarch.operators.vectors import DIM, dot_unrolled, squared_distance_unrolled
from sonarch.session import checkpointed

QUERY_BLOCK = 1024
CAND_BLOCK = 4096


def knn_l2_all(valid: DataFrame, k: int = 200, along: str | None = None) -> DataFrame:
    """For every vector its k nearest vectors by squared distance (itself included).

    With ``along``, the name of a numeric column, there is one row per vector, whose ``neighbors`` hold
    ``neighbor_id``, ``distance`` and that column of the neighbour.
    """
    return knn_l2_in_cluster(valid.withColumn("cluster", F.lit(0)), k, along)


def knn_l2_in_cluster(valid: DataFrame, k: int = 200, along: str | None = None) -> DataFrame:
    """For every vector its k nearest vectors of the same cluster (itself included); ``along`` as in ``knn_l2_all``."""
    rows = near_block_rows(blocks.prepare_items(valid, along), k, QUERY_BLOCK)
    if along:
        found = rows.mapInArrow(blocks.top_k_kernel(k, "l2", False, lists=True), blocks.LISTS_SCHEMA)
        return found.withColumn("neighbors", F.col("neighbors").cast(f"array<struct<neighbor_id: bigint, distance: double, `{along}`: double>>"))
    out = rows.mapInArrow(blocks.top_k_kernel(k, "l2", False), blocks.TOPK_SCHEMA)
    return out.select("query_id", "neighbor_id", F.col("score").alias("distance"), "rank")


def cosine_top_in_cluster(valid: DataFrame, k: int = 10) -> DataFrame:
    """For every vector the k most cosine-similar other vectors of its cluster."""
    rows = near_block_rows(blocks.prepare_items(valid), k + 1, QUERY_BLOCK, "cosine")
    out = rows.mapInArrow(blocks.top_k_kernel(k, "cosine", True), blocks.TOPK_SCHEMA)
    return out.select("query_id", "neighbor_id", F.col("score").alias("cosine"), "rank")


def silhouette(valid: DataFrame) -> DataFrame:
    """Mean silhouette with plain Euclidean distance over all pairs of the given vectors."""
    items = blocks.prepare_items(valid)
    rows = blocks.block_rows(items, query_block=QUERY_BLOCK, cand_block=CAND_BLOCK)
    per_row = rows.mapInArrow(blocks.silhouette_kernel, blocks.SILHOUETTE_SCHEMA)
    result = per_row.agg(F.count(F.lit(1)).alias("n_rows"), F.avg("s").alias("silhouette"))
    if items.select("cluster").distinct().limit(2).count() < 2:
        result = result.withColumn("silhouette", F.lit(None).cast("double"))
    return result.select(F.col("n_rows").cast("bigint"), "silhouette")


def _cosine_expr(a, b, na, nb, dim):
    denom = na * nb
    return F.when(denom == 0, F.lit(0.0)).otherwise(dot_unrolled(a, b, dim) / denom)


def cluster_pairs(valid: DataFrame, dim: int = DIM, block: int = 1024) -> DataFrame:
    """Every ordered pair of vectors in the same cluster (self-pairs included), with cosine.

    Each cluster is cut into hash blocks of about ``block`` vectors, which are
    stored once.  A task reads the stored blocks past a few of its own and pairs
    their vectors, so no vector is copied on disk for its partners.
    """
    sizes = valid.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / block).alias("_nb"))
    comps = [F.get("embedding", i).cast("double").alias(f"x{i}") for i in range(dim)]
    a, b = [f"a{i}" for i in range(dim)], [f"b{i}" for i in range(dim)]
    dealt = valid.join(F.broadcast(sizes), "cluster").withColumn("_b", F.pmod(F.xxhash64("vec_id", F.lit(7)), F.col("_nb")))
    stored = checkpointed(dealt.groupBy("cluster", "_b").agg(F.collect_list(F.struct("vec_id", "norm", *comps)).alias("items")))
    count = stored.count()
    left = stored.select("cluster", F.col("items").alias("left")).repartition(max(1, min(count, 64 + count // 16)))
    right = stored.select("cluster", F.col("items").alias("right")).coalesce(1)
    met = left.hint("shuffle_replicate_nl").join(right, "cluster")
    pairs = met.select("cluster", F.inline("left").alias("id", "n1", *a), "right").select("cluster", "id", "n1", *a, F.inline("right").alias("other_id", "n2", *b))
    dot = None
    for i in range(dim):
        p = F.col(a[i]) * F.col(b[i])
        dot = p if dot is None else dot + p
    denom = F.col("n1") * F.col("n2")
    cos = F.when(denom == 0, F.lit(0.0)).otherwise(dot / denom)
    return pairs.select("id", "other_id", F.col("cluster").alias("cluster_id"), cos.alias("cosine_similarity"))


def scaled_within_rows(valid: DataFrame) -> DataFrame:
    """Each embedding scaled to [0, 1] within its own row, norms recomputed."""
    scaled = valid.withColumn("embedding", row_minmax("embedding"))
    return scaled.withColumn("norm", l2_norm("embedding"))


def seed_vector(valid: DataFrame, seed_id: int | None):
    """The seed row (default: lowest valid vec_id), or None when it is unknown or invalid.

    One vector of seven numbers is a parameter, so it is read once and used
    as literals instead of being joined to every row.
    """
    if seed_id is None:
        return valid.orderBy("vec_id").select("vec_id", "embedding", "norm").first()
    return valid.filter(F.col("vec_id") == F.lit(seed_id)).select("vec_id", "embedding", "norm").first()


def _literal_vector(values) -> "F.Column":
    return F.array(*[F.lit(float(x)) for x in values])


def knn_l2_seed(valid: DataFrame, seed_id: int | None = None, k: int = 200, dim: int = DIM) -> DataFrame:
    """The k nearest vectors to one seed (the seed included)."""
    seed = seed_vector(valid, seed_id)
    if seed is None:
        return valid.limit(0).select(
            F.col("vec_id").alias("query_id"), F.col("vec_id").alias("neighbor_id"),
            F.lit(None).cast("double").alias("distance"), F.lit(None).cast("int").alias("rank"),
        )
    q = _literal_vector(seed.embedding)
    scored = valid.select(
        F.lit(seed.vec_id).cast("bigint").alias("query_id"), F.col("vec_id").alias("neighbor_id"),
        squared_distance_unrolled(q, F.col("embedding"), dim).alias("distance"),
    )
    ranked = top_k(scored, k, [F.round("distance", 6).asc(), F.col("neighbor_id").asc()])
    return ranked.select("query_id", "neighbor_id", "distance", "rank")


def cosine_top_seed(valid: DataFrame, seed_id: int | None = None, k: int = 10, dim: int = DIM) -> DataFrame:
    """The k vectors most cosine-similar to one seed across all clusters (the seed included)."""
    seed = seed_vector(valid, seed_id)
    if seed is None:
        return valid.limit(0).select(
            F.col("vec_id").alias("seed_id"), "vec_id",
            F.lit(None).cast("double").alias("cosine"), F.lit(None).cast("int").alias("rank"),
        )
    q = _literal_vector(seed.embedding)
    scored = valid.select(
        F.lit(seed.vec_id).cast("bigint").alias("seed_id"), "vec_id",
        _cosine_expr(q, F.col("embedding"), F.lit(float(seed.norm)), F.col("norm"), dim).alias("cosine"),
    )
    ranked = top_k(scored, k, [F.round("cosine", 6).desc(), F.col("vec_id").asc()])
    return ranked.select("seed_id", "vec_id", "cosine", "rank")


def pair_cosine(valid: DataFrame, pairs: DataFrame | None = None, dim: int = DIM) -> DataFrame:
    """Cosine of listed ``(position, id_a, id_b)`` pairs; default: each id with the next higher id."""
    if pairs is None:
        numbered = with_ordinal(valid.select("vec_id"), ["vec_id"], "_o")
        nxt = numbered.select(F.col("vec_id").alias("id_b"), (F.col("_o") - 1).alias("_o"))
        pairs = numbered.select(F.col("vec_id").alias("id_a"), "_o").join(nxt, "_o").select(
            (F.col("_o") + 1).alias("position"), "id_a", "id_b"
        )
    a = valid.select(F.col("vec_id").alias("id_a"), F.col("embedding").alias("ea"), F.col("norm").alias("na"))
    b = valid.select(F.col("vec_id").alias("id_b"), F.col("embedding").alias("eb"), F.col("norm").alias("nb"))
    j = pairs.join(a, "id_a", "left").join(b, "id_b", "left")
    cos = F.when(F.col("ea").isNull() | F.col("eb").isNull(), F.lit(None).cast("double")).otherwise(
        _cosine_expr(F.col("ea"), F.col("eb"), F.col("na"), F.col("nb"), dim)
    )
    return j.select(F.col("position").cast("bigint"), "id_a", "id_b", cos.alias("cosine"))


def feature_pair_cosine(features: DataFrame, pairs: DataFrame, columns: list[str]) -> DataFrame:
    """Cosine of listed ``(position, id_a, id_b)`` rows of the features table.

    ``audio_cosine`` compares ``columns``; ``full_cosine`` adds popularity and one
    indicator per genre, of which two rows share one exactly if their genres are
    equal.  0.0 when a norm is 0, null when an id does not exist.  The rows of
    ``id_a`` are sent to every task, so few different ones must be listed.
    """
    def side(name: str) -> DataFrame:
        audio = F.array(*[F.col(c).cast("double") for c in columns])
        return features.select(F.col("unique_id").alias(f"id_{name}"), F.struct("popularity", "genre", audio.alias("audio")).alias(name))

    def compare(dot, square_a, square_b):
        norms = F.sqrt(square_a) * F.sqrt(square_b)
        return F.when(F.isnull("a") | F.isnull("b"), F.lit(None)).when(norms == 0, F.lit(0.0)).otherwise(dot / norms)

    def products(x: str, y: str):
        audio = dot_unrolled(F.col(f"{x}.audio"), F.col(f"{y}.audio"), len(columns))
        same_genre = F.coalesce((F.col(f"{x}.genre") == F.col(f"{y}.genre")).cast("double"), F.lit(0.0))
        return audio, audio + F.col(f"{x}.popularity") * F.col(f"{y}.popularity") + same_genre

    firsts = side("a").join(pairs.select("id_a").distinct(), "id_a", "left_semi")
    rows = pairs.join(F.broadcast(firsts), "id_a", "left").join(side("b"), "id_b", "left")
    (audio, full), (audio_a, full_a), (audio_b, full_b) = products("a", "b"), products("a", "a"), products("b", "b")
    return rows.select(
        F.col("position").cast("bigint"), "id_a", "id_b",
        compare(audio, audio_a, audio_b).alias("audio_cosine"), compare(full, full_a, full_b).alias("full_cosine"),
    )


def seed_cluster_candidates(valid: DataFrame, seed_ids: list[int] | None = None, spark: SparkSession | None = None) -> DataFrame:
    """Every valid vector sharing a cluster with each seed (the seed included).

    The seed table is one row per seed, so it is broadcast and the vectors
    are never shuffled by their (skewed) cluster.
    """
    if seed_ids is None:
        seeds = valid.groupBy("cluster").agg(F.min("vec_id").alias("seed_id"))
    else:
        listed = spark.createDataFrame([(int(s),) for s in seed_ids], "seed_id bigint").distinct()
        seeds = listed.join(valid.select(F.col("vec_id").alias("seed_id"), "cluster"), "seed_id")
    return valid.select("vec_id", "cluster").join(F.broadcast(seeds), "cluster").select("seed_id", "vec_id", "cluster")


def popularity_rerank(
    knn: DataFrame, popularity: DataFrame | None = None, vectors: DataFrame | None = None, weight: float = 5.0, descending: bool = True
) -> DataFrame:
    """Re-score neighbours by distance * (1 + weight * scaled popularity) and re-rank them per query.

    ``popularity`` holds ``(track_id, popularity_scaled)``; ``vectors`` maps
    vec_id to track_id.  Neither is needed where ``knn`` has one row per query, whose
    ``neighbors`` came along with their ``popularity_scaled``; nothing is shuffled then.
    """
    if "neighbors" not in knn.columns:
        nb = vectors.select(F.col("vec_id").alias("neighbor_id"), "track_id")
        rated = knn.join(nb, "neighbor_id", "left").join(popularity, "track_id", "left")
        knn = rated.groupBy("query_id").agg(F.collect_list(F.struct("neighbor_id", "distance", "popularity_scaled")).alias("neighbors"))

    def scored(n):
        score = n["distance"] * (F.lit(1.0) + F.lit(weight) * n["popularity_scaled"])
        # in the order of the fields: nulls last, then by score and id
        return F.struct(
            score.isNull().alias("last"), (-score if descending else score).alias("key"), n["neighbor_id"].alias("neighbor_id"),
            n["distance"].alias("distance"), n["popularity_scaled"].alias("popularity_scaled"), score.alias("score"))

    ranked = knn.select("query_id", F.posexplode(F.sort_array(F.transform("neighbors", scored))).alias("place", "n"))
    return ranked.select("query_id", "n.neighbor_id", "n.distance", "n.popularity_scaled", "n.score", (F.col("place") + 1).alias("rerank"))
