"""Nearest neighbour search by cosine similarity.

Inputs have a unique bigint ``id`` and a finite, non-zero ``vector`` of fixed dimension. Results
have ``id``, ``place``, ``neighbor_id`` and the exact ``similarity``; ties go to the lower neighbour id.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.defaults import SEED
from shoplake.functions.numeric import deterministic_uniform
from shoplake.operators import cells, cosine
from shoplake.operators.cells import TRAINING_ROWS_PER_CENTROID, Cells
from shoplake.operators.joins import broadcast_if_small
from shoplake.operators.ordering import top_k_per_group
from shoplake.scratch import checkpointed

# Pickle these modules by value, so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(cells)
cloudpickle.register_pickle_by_value(cosine)

MAX_BROADCAST_QUERIES = 10_000
TILE_ROWS = 8_192

CELL_ROWS = 96
CELLS_PER_VECTOR = 3
CALIBRATION_QUERIES = 256

_EXACT_TIE_DIGITS = 9
_ROUNDING_DIGITS = 12
_PAIRS_DDL = "id bigint, neighbor_id bigint, similarity double"


def find_exact_neighbors(
    queries_df: DataFrame, vectors_df: DataFrame, k: int
) -> DataFrame:
    """Return each query's ``k`` most similar vectors, comparing similarities to nine decimals.

    Up to ``MAX_BROADCAST_QUERIES`` queries are broadcast, and the vectors are scanned without a
    shuffle. Above that limit, both sides are shuffled into tiles of bounded size.
    """
    queries_df, vectors_df = queries_df.select("id", "vector"), vectors_df.select(
        "id", "vector"
    )
    collected_queries = queries_df.limit(MAX_BROADCAST_QUERIES + 1).toArrow()
    if collected_queries.num_rows <= MAX_BROADCAST_QUERIES:
        pairs_df = _scan(collected_queries, vectors_df, k)
    else:
        single_cell = F.array(F.lit(0))
        probes_df, members_df = (
            df.withColumn("cells", single_cell) for df in (queries_df, vectors_df)
        )
        pairs_df = _search_cells(
            checkpointed(probes_df), members_df, k, _EXACT_TIE_DIGITS
        )
    return _rank_pairs(pairs_df, k, _EXACT_TIE_DIGITS)


def find_approximate_neighbors(
    vectors_df: DataFrame, k: int, recall: float = 0.9, similarity_share: float = 0.95
) -> DataFrame:
    """Find up to ``k`` neighbours per vector, excluding itself, with an inverted file (IVF) index.

    Cells are trained on a sample and hold about ``CELL_ROWS`` vectors regardless of table size. Each
    vector is indexed in a few nearby cells and probes only its nearest cells. The probe count is
    calibrated on a sample to roughly the minimum that finds ``recall`` of the exact neighbours and
    ``similarity_share`` of their total similarity. Clustered data needs very few probes, so the
    cost per vector does not grow with the table. The result is deterministic.
    """
    probes_df, members_df = build_inverted_file(vectors_df, k, recall, similarity_share)
    pairs_df = _search_cells(probes_df, members_df, k + 1, _ROUNDING_DIGITS)
    distinct_pairs_df = (
        pairs_df.filter(F.col("id") != F.col("neighbor_id"))
        .repartition("id")
        .groupBy("id", "neighbor_id")
        .agg(F.max("similarity").alias("similarity"))
    )
    return _rank_pairs(distinct_pairs_df, k, _ROUNDING_DIGITS)


def build_inverted_file(
    vectors_df: DataFrame, k: int, recall: float, similarity_share: float
) -> tuple[DataFrame, DataFrame]:
    """Return the vectors with the ``cells`` to probe, and the candidates with their indexed cells."""
    vectors_df = vectors_df.select("id", "vector")
    # Among duplicate vectors only the lowest ids can be returned as neighbours, so dropping the rest
    # does not change the result and avoids an all-pairs comparison within a large duplicate group.
    candidates_df = checkpointed(
        top_k_per_group(vectors_df, ["vector"], ["id"], k + 1).drop("place")
    )
    total = candidates_df.count()
    if not total:
        empty_df = candidates_df.withColumn("cells", F.array(F.lit(0)))
        return empty_df, empty_df

    num_cells = math.ceil(total * CELLS_PER_VECTOR / CELL_ROWS)
    training_size = Cells.layout(num_cells)[1] * TRAINING_ROWS_PER_CENTROID
    sample = _sample_vectors(candidates_df, total, training_size + CALIBRATION_QUERIES)
    index = Cells.train(cosine.to_unit_vectors(sample[:training_size]), num_cells)
    calibration_sample = sample[-CALIBRATION_QUERIES:]
    num_probes = _calibrate_probe_count(
        calibration_sample, candidates_df, index, k, recall, similarity_share
    )
    return (
        checkpointed(_with_cells(vectors_df, index, num_probes)),
        checkpointed(_with_cells(candidates_df, index, CELLS_PER_VECTOR)),
    )


def _rank_pairs(pairs_df: DataFrame, k: int, digits: int) -> DataFrame:
    sort_cols = [F.rint(F.col("similarity") * 10**digits).desc(), "neighbor_id"]
    top_k_df = top_k_per_group(pairs_df, ["id"], sort_cols, k)
    return top_k_df.select("id", "place", "neighbor_id", "similarity")


def _scan(queries: pa.Table, vectors_df: DataFrame, k: int) -> DataFrame:
    """Broadcast the queries and return each query's top ``k`` pairs per batch of vectors."""
    broadcast_queries = vectors_df.sparkSession.sparkContext.broadcast(queries)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = cosine.find_top_k_pairs(
                broadcast_queries.value, pa.table(batch), k, _EXACT_TIE_DIGITS
            )
            yield from pairs.to_batches()

    return vectors_df.mapInArrow(search_batches, _PAIRS_DDL)


def _search_cells(
    probes_df: DataFrame, members_df: DataFrame, k: int, digits: int
) -> DataFrame:
    """Return each probe's top ``k`` pairs for every tile of its ``cells``.

    A cell's probes and members are each hashed into shards of about ``TILE_ROWS`` rows. A tile
    pairs one probe shard with one member shard, so a skewed cell is spread over many tasks.
    """
    sides = {"probe": probes_df, "member": members_df}
    exploded_dfs = {
        side: df.select("id", "vector", F.explode("cells").alias("cell"))
        for side, df in sides.items()
    }
    probe_shards_df, member_shards_df = (
        df.groupBy("cell").agg(F.ceil(F.count("*") / TILE_ROWS).alias(f"{side}_shards"))
        for side, df in exploded_dfs.items()
    )
    skewed_df = probe_shards_df.join(member_shards_df, "cell").filter(
        "probe_shards + member_shards > 2"
    )
    skewed_df = broadcast_if_small(checkpointed(skewed_df))

    def assign_tiles(side: str, other_side: str) -> DataFrame:
        return (
            exploded_dfs[side]
            .join(skewed_df, "cell", "left")
            .fillna(1, ["probe_shards", "member_shards"])
            .withColumn(side, F.pmod(F.xxhash64("id"), f"{side}_shards"))
            .withColumn(
                other_side,
                F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_shards") - 1)),
            )
            .select("id", "vector", F.struct("cell", *sides))
            .toDF("id", "vector", "tile")
        )

    def search_tile(probe_rows: pa.Table, member_rows: pa.Table) -> pa.Table:
        return cosine.find_top_k_pairs(probe_rows, member_rows, k, digits)

    probe_tiles = assign_tiles("probe", "member").groupBy("tile")
    member_tiles = assign_tiles("member", "probe").groupBy("tile")
    return probe_tiles.cogroup(member_tiles).applyInArrow(search_tile, _PAIRS_DDL)


def _with_cells(vectors_df: DataFrame, index: Cells, count: int) -> DataFrame:
    """Add a ``cells`` column with the ids of each vector's ``count`` nearest cells."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_ids = index.nearest(cosine.to_unit_vectors(pa.table(batch)), count)
            offsets = np.arange(0, cell_ids.size + 1, cell_ids.shape[1])
            yield batch.append_column(
                "cells", pa.ListArray.from_arrays(offsets, cell_ids.ravel())
            )

    vector_type = dict(vectors_df.dtypes)["vector"]
    return vectors_df.mapInArrow(
        assign_cells, f"id bigint, vector {vector_type}, cells array<bigint>"
    )


def _sample_vectors(vectors_df: DataFrame, total: int, size: int) -> pa.Table:
    """Sample about ``size`` vectors in a seeded random order."""
    random_value = deterministic_uniform(F.col("id"), SEED)
    return (
        vectors_df.filter(random_value < 2 * size / total)
        .orderBy(random_value)
        .limit(size)
        .toArrow()
    )


def _calibrate_probe_count(
    sample: pa.Table,
    vectors_df: DataFrame,
    index: Cells,
    k: int,
    recall: float,
    similarity_share: float,
) -> int:
    """Estimate the minimum probe count that meets ``recall`` and ``similarity_share`` on a sample.

    Exact neighbours are fetched well beyond the top ``k``, to determine what a search would return
    in place of those it misses. This collects a fixed number of rows per sample query.
    """
    depth = 5 * k
    pairs_df = _scan(sample, vectors_df, depth + 1).filter(
        F.col("id") != F.col("neighbor_id")
    )
    exact_df = F.broadcast(_rank_pairs(pairs_df, depth, _EXACT_TIE_DIGITS))
    ground_truth = (
        vectors_df.withColumnRenamed("id", "neighbor_id")
        .join(exact_df, "neighbor_id")
        .toArrow()
    )
    if not ground_truth.num_rows:
        return 1
    ground_truth = ground_truth.sort_by([("id", "ascending"), ("place", "ascending")])
    similarity = ground_truth["similarity"].to_numpy().reshape(sample.num_rows, -1)

    cell_ids = index.nearest(cosine.to_unit_vectors(ground_truth), CELLS_PER_VECTOR)
    cell_ids = cell_ids.reshape(*similarity.shape, -1)
    queries = cosine.to_unit_vectors(sample.sort_by("id"))
    num_probes = 1
    while num_probes < len(index):
        hits = np.array(
            list(map(np.isin, cell_ids, index.nearest(queries, num_probes)))
        ).any(axis=2)
        hit_similarity = similarity[hits & (hits.cumsum(axis=1) <= k)].sum()
        if (
            hits[:, :k].mean() >= recall
            and hit_similarity >= similarity_share * similarity[:, :k].sum()
        ):
            break
        num_probes = math.ceil(num_probes * 1.25)
    return num_probes
