"""Cluster near-duplicate documents with a Jaccard similarity self-join on word shingles.

Exact duplicates are first collapsed into one node. Nodes that share a MinHash LSH band are
candidates. Each is assigned to a block of the largest band bucket that it or a neighbour belongs to
(its home bucket), and two blocks that share a band form a tile. A task compares a tile's MinHash
signatures incrementally, prunes a pair once its posterior probability of reaching the threshold is
negligible, and verifies the remaining pairs against their shingles.

Each pair belongs to exactly one tile and is never shuffled. A tile emits one row per node, with its
link count and one edge that preserves connectivity, so row counts scale with documents, not pairs.

Skewed buckets of near-duplicates are resolved in an earlier pass, and texts resolved into the same
group share no tile. When only clusters are needed, the bucket is compared with one of its blocks,
the hub. When counting links, it is compared with the hub's majority shingles, the centre: texts
close enough to the centre form a core in which every pair is guaranteed to be linked. Only texts
outside the core are compared with the whole bucket.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.arrays import changes, run_offsets
from shoplake.llm.components import component_roots, local_roots
from shoplake.llm.documents import (
    KEY,
    NULL_ID,
    Batches,
    Columns,
    limit_rows_per_key,
    group_starts,
    to_keyed_documents,
    map_groups,
    map_texts,
    restore_columns,
    split_batches,
    transform,
)
from shoplake.llm.minhash import Similarity, majority_shingles
from shoplake.llm.texts import Texts
from shoplake.llm.workspace import scratch_tables
from shoplake.operators.joins import join_aggregate
from shoplake.scratch import checkpointed

BLOCK_SIZE_UNITS = 400
CROWDED_BLOCKS = 16

# A text uses one unit of block capacity per this many shingles, rounded up.
SHINGLES_PER_SIZE_UNIT = 1000

_TILE_KEY = ["low", "high"]
_UNRESOLVED = -1


def jaccard_classes(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_places: int = BLOCK_SIZE_UNITS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` and ``n_links`` (the number of similar rows).

    A class is a connected component of the similarity graph, identified by its smallest id. Null
    and blank texts match nothing. Duplicate rows and rows with a null or duplicate id are linked
    like any others; a class with only null ids has a null ``class_id``. Other columns are ignored.
    """
    with scratch_tables(docs.sparkSession) as materialise:
        join = _JaccardJoin(
            to_keyed_documents(docs).drop("rest"), similarity, block_places, materialise
        )
        classified = join.classified(count_links=True)
    return classified.select(
        F.nullif("id", F.lit(NULL_ID)).alias("doc_id"),
        F.nullif("first.id", F.lit(NULL_ID)).alias("class_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_places: int = BLOCK_SIZE_UNITS,
) -> DataFrame:
    """Keep one row with the smallest id, unchanged, from each of the ``jaccard_classes``."""
    keyed_docs = to_keyed_documents(docs)
    with scratch_tables(docs.sparkSession) as materialise:
        join = _JaccardJoin(
            keyed_docs.drop("rest"), similarity, block_places, materialise
        )
        representatives = join.classified(count_links=False).filter(
            F.struct(*KEY) == F.col("first")
        )
    return restore_columns(
        keyed_docs.join(representatives, KEY, "left_semi").dropDuplicates(KEY),
        docs,
        ["text"],
    )


@dataclass(frozen=True)
class _JaccardJoin:
    """A similarity self-join over keyed texts. ``stored`` materialises intermediate tables."""

    texts: DataFrame
    similarity: Similarity
    block_places: int
    stored: Callable[[DataFrame], DataFrame]

    def classified(self, count_links: bool) -> DataFrame:
        """Return each row's ``KEY``, its class's smallest key (``first``) and optionally ``n_links``."""
        schema = "id long, digest long, content binary, places int, bands array<long>"
        compute_digests = partial(_compute_content_digests, similarity=self.similarity)
        digests = self.stored(map_texts(self.texts, compute_digests, schema))
        has_shingles = F.col("places") > 0
        nodes = self.stored(
            digests.filter(has_shingles)
            .groupBy("content", "places", "bands")
            .agg(F.min(F.struct(*KEY)).alias("first"), F.count("*").alias("copies"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        classes = _classes(nodes, self._links(nodes, count_links))
        clustered = (
            digests.filter(has_shingles)
            .join(classes, "content")
            .select(*KEY, "first", "n_links")
        )
        result = clustered.union(
            digests.filter(~has_shingles).select(*KEY, F.struct(*KEY), F.lit(0))
        )
        return checkpointed(result if count_links else result.drop("n_links"))

    def _links(self, nodes: DataFrame, count_links: bool) -> DataFrame:
        shared_bands = self.stored(_shared_bands(nodes))
        members = _assign_home_buckets(shared_bands).join(
            nodes.select("node", "first.*", "copies", "places"), "node"
        )
        blocks = self._blocks(
            members.withColumn("settled", F.lit(_UNRESOLVED).cast("long"))
        )
        skewed_blocks = blocks.filter(F.col("parts") > CROWDED_BLOCKS)
        if skewed_blocks.isEmpty():
            return self._compare(blocks, self._tiles(shared_bands, blocks))

        hubs = skewed_blocks.groupBy("home").agg(F.min("block").alias("hub"))
        block_to_hub = join_aggregate(
            skewed_blocks.select("home", "block").distinct(), hubs, "home"
        )
        if count_links:
            hub_links = self._core_links(skewed_blocks, block_to_hub)
            roots = hub_links.select("node", "root")
        else:
            hub_links = self._compare(
                skewed_blocks, block_to_hub.select("hub", "block").toDF(*_TILE_KEY)
            )
            roots = component_roots(_canonical_edges(hub_links))
        regroup_cols = {
            "home": F.coalesce("root", "home"),
            "settled": F.coalesce("root", F.lit(_UNRESOLVED)),
        }
        blocks = self._blocks(
            members.join(roots, "node", "left").withColumns(regroup_cols)
        )
        return self._compare(blocks, self._tiles(shared_bands, blocks)).union(hub_links)

    def _core_links(
        self, skewed_blocks: DataFrame, block_to_hub: DataFrame
    ) -> DataFrame:
        """Return the ``root`` and within-core ``links`` of each node in a skewed bucket's core."""
        hub_blocks = block_to_hub.filter(F.col("block") == F.col("hub"))
        centres = map_groups(
            self._signed(skewed_blocks.join(hub_blocks, "block", "left_semi")),
            ["block"],
            _compute_block_centres,
            "hub long, centre binary",
            payload="shingles",
        )
        core = self.stored(
            transform(
                self._signed(skewed_blocks).join(
                    join_aggregate(block_to_hub, centres, "hub"), "block"
                ),
                partial(_compare_to_centres, similarity=self.similarity),
                "hub long, node long, copies long",
            )
        )
        totals = core.groupBy("hub").agg(
            F.min("node").alias("root"), F.sum("copies").alias("rows")
        )
        link_count = (F.col("rows") - F.col("copies")).alias("links")
        return join_aggregate(core, totals, "hub").select("node", "root", link_count)

    def _blocks(self, members: DataFrame) -> DataFrame:
        """Split each home bucket into ``parts`` bounded-size blocks and add a ``block`` column."""
        members = self.stored(members)
        num_blocks = F.ceil(F.sum("places") / self.block_places).alias("parts")
        with_counts = join_aggregate(
            members, members.groupBy("home").agg(num_blocks), "home"
        )
        return self.stored(
            with_counts.withColumn(
                "block", F.xxhash64("home", F.pmod("digest", "parts"))
            )
        )

    def _tiles(self, shared_bands: DataFrame, blocks: DataFrame) -> DataFrame:
        """Return block pairs that share a band, excluding pairs within the same resolved group.

        Blocks are first joined to whole groups, so pairs within a group are never generated.
        """
        node_bands = shared_bands.join(blocks, "node").select(
            "band", "block", "settled"
        )
        block_bands = self.stored(node_bands.distinct())
        groups = block_bands.select("band", F.col("settled").alias("other")).distinct()
        should_compare = (F.col("one") != F.col("other")) | (
            F.col("one") == _UNRESOLVED
        )
        candidates = (
            block_bands.toDF("band", "low", "one")
            .join(groups, "band")
            .filter(should_compare)
        )
        pairs = candidates.join(
            block_bands.toDF("band", "high", "other"), ["band", "other"]
        )
        return pairs.filter(F.col("low") <= F.col("high")).select(*_TILE_KEY).distinct()

    def _signed(self, blocks: DataFrame) -> DataFrame:
        """Join block members to their texts and compute MinHash signatures and sorted shingles."""
        members = blocks.select(*KEY, "block", "node", "copies").hint("merge")
        return transform(
            self.texts.join(members, KEY),
            partial(_compute_signatures, similarity=self.similarity),
            "block long, node long, copies long, signature binary, shingles binary",
        )

    def _compare(self, blocks: DataFrame, tiles: DataFrame) -> DataFrame:
        """Replicate block members to their tiles and find the similar pairs within each tile."""
        tile_blocks = tiles.withColumn(
            "block", F.explode(F.array_distinct(F.array(*_TILE_KEY)))
        )
        return self.stored(
            map_groups(
                self._signed(blocks).join(tile_blocks, "block"),
                _TILE_KEY,
                partial(_join_tiles, similarity=self.similarity),
                "node long, root long, links long",
                payload="shingles",
                order=["block", "node"],
            )
        )


def _shared_bands(nodes: DataFrame) -> DataFrame:
    """Return bands shared by several nodes. ``home`` is always negative and grows with band size."""
    node_bands = nodes.select("node", F.explode("bands").alias("band"))
    band_counts = node_bands.groupBy("band").count().filter(F.col("count") > 1)
    bucket = F.shiftleft(F.floor(4 * F.log2("count")) - 256, 54) + F.shiftrightunsigned(
        "band", 10
    )
    return join_aggregate(node_bands, band_counts, "band").select(
        "node", "band", bucket.alias("home")
    )


def _assign_home_buckets(shared_bands: DataFrame) -> DataFrame:
    """Co-locate nodes with their neighbours, since each node bucketed apart would add a tile."""
    node_buckets = _max_home_bucket(shared_bands, "node")
    band_buckets = _max_home_bucket(
        join_aggregate(shared_bands.drop("home"), node_buckets, "node"), "band"
    )
    return _max_home_bucket(
        join_aggregate(shared_bands.drop("home"), band_buckets, "band"), "node"
    )


def _max_home_bucket(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(F.max("home").alias("home"))


def _canonical_edges(links: DataFrame) -> DataFrame:
    return links.filter(F.col("node") != F.col("root")).select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )


def _classes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Map each node's ``content`` to its component's smallest key and its per-row link count."""
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    with_roots = nodes.join(component_roots(_canonical_edges(links)), "node", "left")
    with_roots = with_roots.withColumn("root", F.coalesce("root", "node"))
    representatives = with_roots.groupBy("root").agg(F.min("first").alias("first"))
    n_links = (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    with_counts = with_roots.join(link_counts, "node", "left").select(
        "content", "root", n_links
    )
    return join_aggregate(with_counts, representatives, "root")


def _compute_content_digests(batch: pa.RecordBatch, similarity: Similarity) -> Columns:
    shingles = similarity.shingles(batch["text"])
    bands = similarity.band_keys(similarity.signatures(shingles))
    return {
        **{name: batch[name] for name in KEY},
        "content": list(map(xxhash.xxh3_128_digest, shingles.to_binary().to_pylist())),
        "places": -(-shingles.lengths // SHINGLES_PER_SIZE_UNIT),
        "bands": Texts(
            bands.ravel(), np.arange(len(batch) + 1) * similarity.bands
        ).to_lists(),
    }


def _compute_signatures(batches: Batches, similarity: Similarity) -> Iterator[Columns]:
    for batch in split_batches(limit_rows_per_key(batches, 1)):
        shingles = similarity.shingles(batch["text"])
        sorted_shingles = map(
            np.sort, np.split(shingles.symbols, shingles.offsets[1:-1])
        )
        yield {
            **{name: batch[name] for name in ("block", "node", "copies")},
            "signature": [
                values.tobytes() for values in similarity.signatures(shingles)
            ],
            "shingles": [
                values[changes(values)].tobytes() for values in sorted_shingles
            ],
        }


def _unpack_shingle_sets(column: pa.Array) -> Texts:
    packed = Texts.as_bytes(column)
    return Texts(packed.symbols.view(np.uint64), packed.offsets // 8)


def _compute_block_centres(batch: pa.RecordBatch) -> Iterator[Columns]:
    offsets = run_offsets(group_starts(batch, ["block"]))
    hubs = (
        _unpack_shingle_sets(batch["shingles"][start:stop])
        for start, stop in pairwise(offsets)
    )
    centres = [majority_shingles(hub).tobytes() for hub in hubs]
    yield {"hub": batch["block"].take(offsets[:-1]), "centre": centres}


def _compare_to_centres(batches: Batches, similarity: Similarity) -> Iterator[Columns]:
    for batch in split_batches(batches, "shingles"):
        for start, stop in pairwise(run_offsets(group_starts(batch, ["hub"]))):
            members = batch[start:stop]
            centre = np.frombuffer(members["centre"][0].as_py(), np.uint64)
            yield members.filter(
                similarity.in_core(_unpack_shingle_sets(members["shingles"]), centre)
            )


def _join_tiles(batch: pa.RecordBatch, similarity: Similarity) -> Iterator[Columns]:
    """Yield the local component ``root`` and number of ``links`` of each linked node in a tile."""
    batch = batch.filter(group_starts(batch, [*_TILE_KEY, "node"]))
    nodes, blocks, copies = (
        batch[name].to_numpy() for name in ("node", "block", "copies")
    )
    signatures = (
        Texts.as_bytes(batch["signature"])
        .symbols.view(np.uint32)
        .reshape(len(batch), -1)
    )
    shingles = _unpack_shingle_sets(batch["shingles"])

    roots = nodes.copy()
    links = np.zeros(len(batch), np.int64)
    for start, stop in pairwise(run_offsets(group_starts(batch, _TILE_KEY))):
        tile = slice(start, stop)
        split_idx = np.searchsorted(blocks[tile], blocks[stop - 1])
        shingle_sets = Texts(shingles.symbols, shingles.offsets[start : stop + 1])
        pairs = similarity.links(signatures[tile], shingle_sets, split_idx)
        roots[tile] = nodes[tile][local_roots(stop - start, *pairs)]
        links[tile] = np.bincount(
            pairs.ravel(), copies[tile][pairs[::-1]].ravel(), stop - start
        )
    yield {
        "node": nodes[links > 0],
        "root": roots[links > 0],
        "links": links[links > 0],
    }
