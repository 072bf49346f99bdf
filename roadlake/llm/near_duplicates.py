"""Near-duplicate document clustering using ProbMinHash, LSH banding and exact verification.

Exact duplicates are first collapsed into one node. Nodes that share a bucket are candidates, but candidate pairs are
never enumerated. Instead, nodes are grouped into *tiles*, bounded sets of texts that one task verifies and reduces to
a spanning forest:

1. Nodes are grouped by ``home``, the smallest node id in any of their buckets. This links nearly all duplicates.
2. Candidates that are still in different components are compared in additional tiles, so no candidate edge is missed.
   Before that, buckets that span many components are pruned of texts with too much unique content to match, such as
   texts that share only boilerplate.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from roadlake.llm.batches import (
    apply_text_udf,
    chunk_batches,
    release_memory,
    rebatch_by_key,
)
from roadlake.llm.minhash import Shingles
from roadlake.llm.rows import (
    ROW_KEY,
    join_one_doc_per_result,
    row_key,
    row_struct,
    text_or_empty,
)
from roadlake.operators.components import connected_components
from roadlake.operators.joins import Lookup, join_back, join_salted
from roadlake.workspace import materialize, materialize_with_count

_CHUNK_BYTES = 1 << 19
_TEXTS_PER_BLOCK = 600


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching and partitioning settings for near-duplicate detection.

    Texts are linked if the probability Jaccard similarity of their ``shingle_words``-word shingles is at least
    ``threshold``. With the default bands, the LSH false negative rate is three in a million for a pair at the
    threshold, and less than one in a trillion at 0.9. ``block_bytes`` (half a tile) and ``crowded_classes`` affect
    only performance.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_registers: int = 5
    block_bytes: int = 2 << 20
    crowded_classes: int = 100


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute the ``digest``, ``n_bytes`` and LSH ``buckets`` of each row's text."""

    def compute_buckets(texts: pa.Array) -> pa.Array:
        return Shingles.of(texts, config.shingle_words).buckets(
            config.n_bands, config.band_registers
        )

    return docs.select(
        *row_key(),
        "doc_id",
        unhex(sha2(text_or_empty(), 256)).alias("digest"),
        octet_length(text_or_empty()).alias("n_bytes"),
        apply_text_udf(compute_buckets, "array<long>", _CHUNK_BYTES).alias("buckets"),
    )


def _distinct_texts(sketches: DataFrame) -> DataFrame:
    """Deduplicate to one ``node`` per text, with its row count (``n_rows``) and its ``first`` row in id order."""
    first_row = F.min(
        struct(col("doc_id").isNull().alias("lacks_id"), "doc_id", *ROW_KEY)
    ).alias("first")
    texts = sketches.groupBy("digest", "n_bytes", "buckets").agg(
        count("*").alias("n_rows"), first_row
    )
    return materialize(texts.withColumn("node", monotonically_increasing_id()))


def _bucket_members(texts: DataFrame) -> DataFrame:
    """Return the members of each multi-node ``bucket``, with the bucket's smallest node id as ``leader``."""
    banded = texts.select("node", explode("buckets").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    shared_buckets = materialize(buckets.where(col("size") > 1))
    leaders = shared_buckets.drop("size").hint("merge")
    return materialize(
        join_salted(banded, leaders, ["bucket"], "inner", shared_buckets.drop("leader"))
    )


def _with_block_counts(
    nodes: DataFrame, group_col: str, config: SimilarityConfig
) -> DataFrame:
    """Add ``n_blocks``, the number of size-bounded blocks that each node's group must be split into."""
    load = F.sum(
        greatest(col("n_bytes") / config.block_bytes, lit(1 / _TEXTS_PER_BLOCK))
    )
    block_counts = nodes.groupBy(group_col).agg(
        least(ceil(load), count("*")).alias("n_blocks")
    )
    return (
        Lookup.of(block_counts.where(col("n_blocks") > 1))
        .attach(nodes, [group_col])
        .fillna({"n_blocks": 1})
    )


def _block_id(seed: int) -> Column:
    return pmod(xxhash64("node", lit(seed)), "n_blocks")


def _verify_candidates(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Verify the candidates in each ``tile`` and return the edges (``a``, ``b``) that merge components."""

    def find_edges(batches):
        for tile in rebatch_by_key(batches, "tile"):
            nodes = tile["node"].to_numpy()
            components = tile["component"].to_numpy()
            if (components != components[0]).any():
                pairs = Shingles.of(tile["text"], config.shingle_words).links(
                    components, config.threshold
                )
                edges = nodes[np.array(list(pairs), np.int64).reshape(-1, 2)]
                yield pa.record_batch({"a": edges[:, 0], "b": edges[:, 1]})
        release_memory()

    sorted_tiles = (
        tiles.select("tile", "node", "component", "text")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return materialize(sorted_tiles.mapInArrow(find_edges, "a long, b long"))


def _primary_bucket_tiles(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build one tile per ``home`` group.

    Large groups are hash-partitioned into blocks with two seeds, so that the blocks' components overlap and merge.
    """
    first_tile, second_tile = (
        xxhash64("home", lit(seed), _block_id(seed)) for seed in (0, 1)
    )
    tiles = when(col("n_blocks") > 1, array(first_tile, second_tile)).otherwise(
        array(first_tile)
    )
    with_counts = _with_block_counts(candidates, "home", config)
    return with_counts.select(
        explode(tiles).alias("tile"), "node", col("node").alias("component"), "text"
    )


def _with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    labelled = nodes.join(connected_components(edges), "node", "left")
    return materialize(labelled.withColumn("component", coalesce("component", "node")))


def _find_isolated_nodes(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Find nodes with too much mass on shingles unique to their component to match another component in ``texts``."""

    def explode_shingles(batches):
        for batch in chunk_batches(batches, "text", _CHUNK_BYTES):
            shingles = Shingles.of(batch["text"], config.shingle_words)
            id_cols = {
                name: batch[name].take(shingles.owners)
                for name in ("node", "component")
            }
            yield pa.record_batch(
                id_cols
                | {"shingle": shingles.hashes.view(np.int64), "mass": shingles.masses}
            )

    shingles = materialize(
        texts.mapInArrow(
            explode_shingles, "node long, component long, shingle long, mass double"
        )
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        (F.min("component") == F.max("component")).alias("is_private"),
        count("*").alias("size"),
    )
    repeated = materialize(shingle_stats.where(~col("is_private") | (col("size") > 1)))
    cross_component = repeated.where(~col("is_private")).select("shingle")
    exclusive = join_salted(
        shingles, cross_component, ["shingle"], "left_anti", repeated.drop("is_private")
    )
    exclusive_mass = exclusive.groupBy("node").agg(
        F.round(F.sum("mass"), 6).alias("mass")
    )
    return materialize(
        exclusive_mass.where(col("mass") > round(1 - config.threshold, 6)).select(
            "node"
        )
    )


def _find_unresolved_members(
    members: DataFrame, nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the members of buckets that span multiple components, pruning isolated nodes from hot buckets."""
    labelled = materialize(
        members.select("bucket", "node").join(nodes.select("node", "component"), "node")
    )
    n_components = count_distinct("component").alias("n_classes")
    bucket_stats = labelled.groupBy("bucket").agg(
        n_components, count("*").alias("size")
    )
    mixed_buckets = materialize(bucket_stats.where(col("n_classes") > 1))
    unresolved = materialize(
        join_salted(
            labelled,
            mixed_buckets,
            ["bucket"],
            "inner",
            mixed_buckets.drop("n_classes"),
        )
    )
    is_hot = col("n_classes") > config.crowded_classes
    hot_nodes, n_hot_nodes = materialize_with_count(
        unresolved.where(is_hot).select("node", "component").distinct()
    )
    if n_hot_nodes == 0:
        return unresolved
    remaining = unresolved.where(is_hot).join(
        _find_isolated_nodes(texts.join(hot_nodes, "node"), config), "node", "left_anti"
    )
    return unresolved.where(~is_hot).unionByName(remaining)


def _cross_component_tiles(
    unresolved: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build tiles so that any two members of a bucket share a tile if their components differ.

    Each large component forms its own group (``party``), which needs no self-comparison; other nodes are grouped by
    ``home``. A node is paired with every block of each group that has a different component in one of its buckets.
    """
    unresolved_nodes = materialize(nodes.join(unresolved, "node", "left_semi"))
    sizes = unresolved_nodes.groupBy("component").agg(count("*").alias("n_nodes"))
    sized = Lookup.of(sizes.where(col("n_nodes") > config.crowded_classes)).attach(
        unresolved_nodes, ["component"]
    )
    group_key = when(col("n_nodes").isNull(), col("home")).otherwise(
        bitwise_not("component")
    )
    node_groups = _with_block_counts(
        sized.withColumn("party", group_key), "party", config
    ).select("node", "party", "n_blocks")
    members = materialize(
        unresolved.select("bucket", "node", "component").join(node_groups, "node")
    )

    targets = members.groupBy(
        "bucket", col("party").alias("host"), col("n_blocks").alias("n_host_blocks")
    ).agg(F.min("component").alias("least"), F.max("component").alias("greatest"))
    has_other_component = (col("component") != col("least")) | (
        col("component") != col("greatest")
    )
    node_targets = join_salted(
        members, materialize(targets), ["bucket"], "inner"
    ).where(has_other_component)
    node_targets = node_targets.select(
        "node", "component", "party", "n_blocks", "host", "n_host_blocks"
    ).distinct()
    blocks = node_targets.withColumn(
        "host_block", explode(sequence(lit(0), col("n_host_blocks") - 1))
    )
    source_block = xxhash64("party", _block_id(0))
    target_block = xxhash64("host", "host_block")
    tile = xxhash64(
        least(source_block, target_block), greatest(source_block, target_block)
    )
    return materialize(blocks.select(tile.alias("tile"), "node", "component"))


def _cluster_texts(
    docs: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Cluster the distinct texts, returning each one's ``digest``, ``n_rows``, ``first`` row and ``component``."""
    texts = _distinct_texts(sketches)
    members = _bucket_members(texts)
    primary_groups = members.groupBy("node").agg(F.min("leader").alias("home"))
    candidate_keys = materialize(
        texts.join(primary_groups, "node").select(
            "node", "home", "n_bytes", "first.id_key", "first.text_key"
        )
    )
    candidates = materialize(
        join_one_doc_per_result(
            docs, [text_or_empty().alias("text")], candidate_keys
        ).drop(*ROW_KEY)
    )

    primary_edges = _verify_candidates(
        _primary_bucket_tiles(candidates, config), config
    )
    nodes = _with_component(candidates.drop("text"), primary_edges)
    candidate_texts = candidates.select("node", "text")
    cross_tiles = _cross_component_tiles(
        _find_unresolved_members(members, nodes, candidate_texts, config), nodes, config
    )
    cross_edges = _verify_candidates(cross_tiles.join(candidate_texts, "node"), config)
    return _with_component(
        texts.drop("buckets"), primary_edges.unionByName(cross_edges)
    )


def near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates; return ``doc_id``, ``class_id``, ``class_size`` and ``is_representative`` per document.

    A class is a connected component of the similarity graph. Its representative is the document with the smallest
    ``doc_id``, which is also the ``class_id``; null ids sort last, and ties are broken by text hash.
    Two classes share a ``class_id`` only if their representatives share an id. Texts without words match only
    exact duplicates, and null text is treated as empty. Duplicate input rows each get their own output row.
    """
    sketches = materialize(_compute_sketches(docs, config))
    texts = _cluster_texts(docs, sketches, config)
    classes = texts.groupBy("component").agg(
        F.min("first").alias("head"), F.sum("n_rows").alias("class_size")
    )
    labelled = materialize(
        join_back(
            texts.drop("first"), materialize(classes), ["component"], "class_size"
        )
    )
    is_representative = (col("id_key") == col("head.id_key")) & (
        col("text_key") == col("head.text_key")
    )
    return join_back(sketches, labelled, ["digest"], "n_rows").select(
        "doc_id",
        col("head.doc_id").alias("class_id"),
        "class_size",
        is_representative.alias("is_representative"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unchanged row, the representative, from each class of ``near_duplicate_classes``."""
    texts = _cluster_texts(docs, _compute_sketches(docs, config), config)
    representative_keys = materialize(
        texts.groupBy("component")
        .agg(F.min("first").alias("head"))
        .select("head.*")
        .select(*ROW_KEY)
    )
    return join_one_doc_per_result(docs, [row_struct()], representative_keys).select(
        "row.*"
    )
