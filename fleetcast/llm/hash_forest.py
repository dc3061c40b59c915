"""Nearest vectors with a forest of sorted hash strings.

Every tree gives a vector a long string of bits: the signs of its products with
random directions. The index is the sorted array of these strings, one per tree,
over one block of rows. A query finds the longest prefix that its own string
shares with each array. Then all trees climb together, one bit at a time, until
the entries under their prefixes make up enough candidates, which are scored exactly.

Rows and queries are dealt to cells of bounded size (``BLOCK_ROWS`` rows,
``BLOCK_QUERIES`` queries). Each cell builds its forest and returns the best of
its block for each query; the best over all blocks are the result.

``CANDIDATE_SHARE`` is the part of a block that the trees must offer. It sets the
recall. Vectors that are spread evenly in all directions need a large part:
no hash tells their neighbours from the rest. Clustered vectors need little.

Signs tell angles, not lengths. So a block is cut by length into bands (``LENGTH_BAND``)
with a forest each. Within a band, each vector gets one more coordinate, which makes all of
them equally long, and queries get a zero there. Then the smallest angle belongs to the
largest inner product.

Vectors that are null, zero, or hold a null or non-finite component take no part,
as a query or as a candidate. Vectors of another length than the most common one
take no part either. Ties go to the smaller id. Repeated ids are separate rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.frames import written

TREES, BITS = 48, 32
#: Vectors of one forest differ in length by this factor at most.
LENGTH_BAND = 1.5
CANDIDATE_SHARE = 0.6
BLOCK_ROWS, BLOCK_QUERIES = 8192, 16384


def _directions(size: int) -> np.ndarray:
    return np.random.default_rng(size).standard_normal((size, TREES * BITS)).astype(np.float32)


def hash_strings(vectors: np.ndarray) -> np.ndarray:
    """The bit string of each vector in each tree, as a number whose first bit is the highest."""
    signs = (vectors.astype(np.float32) @ _directions(vectors.shape[1]) > 0).reshape(len(vectors), TREES, BITS // 8, 8)
    return np.packbits(signs, axis=3)[..., 0].copy().view(">u4")[..., 0].astype(np.int64)


class HashForest:
    """Sorted hash strings of a block of vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        scaled = vectors / np.abs(vectors).max()
        squares = (scaled * scaled).sum(axis=1)
        strings = hash_strings(np.column_stack([scaled, np.sqrt(squares.max() - squares)])).T
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def candidates(self, queries: np.ndarray, least: int) -> Iterator[np.ndarray]:
        """For each query, a mask of the vectors that the trees offer."""
        strings = hash_strings(np.column_stack([queries, np.zeros(len(queries))]))
        # Ranges under each prefix length: the trees climb together from the longest.
        low = np.empty((BITS + 1, len(queries), TREES), dtype=np.int32)
        high = np.empty_like(low)
        for bits in range(BITS + 1):
            rest = BITS - bits
            first = (strings >> rest) << rest
            for tree in range(TREES):
                low[bits, :, tree] = np.searchsorted(self.sorted[tree], first[:, tree], side="left")
                high[bits, :, tree] = np.searchsorted(self.sorted[tree], first[:, tree] + (1 << rest), side="left")
        for q in range(len(queries)):
            offered = (high[:, q] - low[:, q]).sum(axis=1)
            # The entries of several trees overlap, so the level is found by looking.
            level = int(np.flatnonzero(offered >= least)[-1]) if offered[0] >= least else 0
            while True:
                mask = np.zeros(len(self.vectors), dtype=bool)
                for tree in range(TREES):
                    mask[self.order[tree, low[level, q, tree]:high[level, q, tree]]] = True
                if level == 0 or mask.sum() >= least:
                    break
                level -= 1
            yield mask


def exact_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products in double precision, equal for equal vectors wherever they stand."""
    return (vectors * query).sum(axis=1)


def nearest_in_block(forest: HashForest, ids: np.ndarray, rows: np.ndarray, queries: np.ndarray, query_rows: np.ndarray, k: int, share: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Index of each query, and the ids and scores of its best ``k`` candidates in the block."""
    least = min(len(ids), max(4 * k, int(share * len(ids))))
    for q, mask in enumerate(forest.candidates(queries, least)):
        mask &= rows != query_rows[q]
        found = np.flatnonzero(mask)
        if not len(found):
            continue
        rough = forest.vectors[found] @ queries[q]
        if len(found) > k:
            bound = np.partition(rough, len(rough) - k)[len(rough) - k]
            found = found[rough >= bound - 1e-9 * max(1.0, abs(bound))]
        scores = exact_products(forest.vectors[found], queries[q])
        best = np.lexsort((ids[found], -scores))[:k]
        yield q, ids[found][best], scores[best]


def best_of_bands(q: np.ndarray, found: np.ndarray, scores: np.ndarray, query_rows: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The best ``k`` hits of each query: its row and id, and the ids and scores of the hits."""
    order = np.lexsort((found, -scores, q))
    q, found, scores = q[order], found[order], scores[order]
    top = np.arange(len(q)) - np.searchsorted(q, q) < k
    return query_rows[q[top]], query_ids[q[top]], found[top], scores[top]


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 20, vec_id: str = "vec_id", embedding: str = "embedding", share: float = CANDIDATE_SHARE) -> DataFrame:
    """The ``k`` nearest rows of each query row: query_id, rank, vec_id, score.

    ``is_query`` is an SQL condition that tells the query rows; every row but the query's own is a candidate.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("vector"), F.coalesce(F.expr(is_query), F.lit(False)).alias("asks"))
    finite = F.forall("vector", lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).withColumn("row", F.monotonically_increasing_id())
    rows = written(rows.withColumn("size", F.size("vector")), "forest-vectors")
    sizes = rows.groupBy("size").agg(F.count("*").alias("n"), F.count_if("asks").alias("asking")).orderBy(F.desc("n"), "size").limit(1).collect()
    if not sizes:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score")).limit(0)
    rows = rows.where(F.col("size") == sizes[0]["size"])
    blocks, query_blocks = (max(1, -(-n // most)) for n, most in ((sizes[0]["n"], BLOCK_ROWS), (sizes[0]["asking"], BLOCK_QUERIES)))
    place = lambda salt, parts: F.pmod(F.xxhash64("row", F.lit(salt)), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    # Both sides of the cogroup come from one table; new names keep their columns apart when Spark prunes one side.
    given = [F.col(name).alias(name) for name in ("id", "row", "vector")]
    index = rows.select(place("row", blocks).alias("block"), *given).select("*", every(query_blocks).alias("query_block"))
    asking = rows.where("asks").select(place("query", query_blocks).alias("query_block"), *given).select("*", every(blocks).alias("block"))

    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = [(*(np.zeros(0, np.int64) for _ in range(3)), np.zeros(0))]
        if len(index) and len(queries):
            vectors, ids, own = matrix(index["vector"]), index["id"].to_numpy(), index["row"].to_numpy()
            lengths = np.log(np.linalg.norm(vectors / np.abs(vectors).max(), axis=1) + 1e-300)
            band_of = np.floor((lengths.max() - lengths) / np.log(LENGTH_BAND)).astype(int)
            bands = [(HashForest(vectors[band_of == b]), ids[band_of == b], own[band_of == b]) for b in np.unique(band_of)]
            for start in range(0, len(queries), 256):
                part = queries.slice(start, 256)
                query_ids, query_rows = part["id"].to_numpy(), part["row"].to_numpy()
                hits = [(np.full(len(found), q), found, scores) for band in bands
                        for q, found, scores in nearest_in_block(*band, matrix(part["vector"]), query_rows, k, share)]
                if hits:
                    out.append(best_of_bands(*map(np.concatenate, zip(*hits)), query_rows, query_ids, k))
        return pa.table({name: np.concatenate(column) for name, column in zip(("query_row", "query_id", "vec_id", "score"), zip(*out))})

    cells = index.groupBy("block", "query_block").cogroup(asking.groupBy("block", "query_block"))
    found = cells.applyInArrow(search, "query_row long, query_id long, vec_id long, score double")
    best = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
