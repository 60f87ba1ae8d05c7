"""Near-duplicate detection: a self-join on the Jaccard similarity of word n-grams, using MinHash LSH.

1. Compute each document's band hashes in one pass. Documents with equal n-gram sets collapse into one weighted node.
2. Shuffle on the band hashes to find the buckets that contain multiple nodes.
3. Assign each node to its largest bucket (its anchor) and split each anchor into blocks of bounded size. A tile is a
   pair of blocks, and a text is sent only to tiles that may contain a node it shares a bucket with. Each candidate pair
   therefore falls in exactly one tile, however many bands it shares, and skewed buckets are spread over many tasks.
4. Verify each tile's pairs on their full n-gram sets, returning link counts and a spanning forest.
5. Compute the connected components of the forests to get the duplicate classes.

The number of tiles is quadratic in bucket size, so the nodes of a large bucket are first compared with its most
representative node (the pivot). Nodes very similar to the pivot (the core) provably form a clique, so the tiles among
them are skipped.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from aftercast.llm.arrays import (
    counts_to_offsets,
    count_values,
    splitmix64,
    counts_to_group_ids,
    is_run_start,
)
from aftercast.llm.texts import (
    with_small_arrow_batches,
    filter_by_row_keys,
    apply_text_udf,
    valid_utf8_text,
    row_key,
    struct_array,
    text_chunks,
)
from aftercast.llm.words import HashedWords
from aftercast.operators.components import connected_components
from aftercast.operators.joins import skew_safe_join
from aftercast.sources.scratch import materialise

_SIGNATURE_SCHEMA = "struct<fingerprint: binary, size: long, buckets: array<long>>"
# Approximate upper bound on the nodes in a block, regardless of how short their texts are.
_NODES_PER_BLOCK = 256
_MAX_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Similarity threshold and LSH settings for the Jaccard self-join.

    ``recall`` is the probability of finding a pair exactly at the threshold; it is higher for more similar pairs.
    ``block_ngrams`` controls the size of the verification tasks and does not affect the result.
    """

    ngram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.99999
    most_hashes: int = 256
    block_ngrams: int = 2**19

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band), maximising rows to reduce false positives while meeting the target recall."""
        for rows in range(self.most_hashes, 0, -1):
            for bands in range(1, self.most_hashes // rows + 1):
                if 1 - (1 - self.threshold**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.most_hashes} hashes cannot give recall {self.recall} at {self.threshold}"
        )


def _hash_ngram_sets(texts: pa.Array, ngram_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct n-gram hashes of each text. A text with no words is hashed as a single n-gram."""
    hashes, counts = HashedWords(texts).ngrams(ngram_words)
    ngram_sets = [
        np.sort(ngrams) for ngrams in np.split(hashes, np.cumsum(counts)[:-1])
    ]
    for text_id in np.flatnonzero(counts == 0):
        ngram_sets[text_id] = np.array(
            [xxhash.xxh3_64_intdigest(texts[text_id].as_py().encode())], np.uint64
        )
    return [ngrams[is_run_start(ngrams)] for ngrams in ngram_sets]


def _compute_lsh_buckets(
    ngram_sets: list[np.ndarray], bands: int, rows: int
) -> np.ndarray:
    """Return one bucket hash per set and band. Multiplying by an odd number permutes the 32-bit n-gram hashes."""
    hashes = (np.concatenate(ngram_sets) | 1).astype(np.uint32)
    starts = counts_to_offsets(list(map(len, ngram_sets)))[:-1]
    multipliers = (splitmix64(np.arange(1, bands * rows + 1)) | 1).astype(np.uint32)
    minhashes = np.stack(
        [
            np.minimum.reduceat(hashes * multiplier, starts)
            for multiplier in multipliers
        ],
        axis=1,
    )
    buckets = splitmix64(np.arange(1, bands + 1))
    for row in range(rows):
        buckets = splitmix64(buckets + minhashes[:, row::rows])
    return buckets.view(np.int64)


def _compute_signatures(docs: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    bands, rows = join.banding()

    def compute_chunk_signatures(chunks: Iterable[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunks:
            ngram_sets = _hash_ngram_sets(texts, join.ngram_words)
            yield struct_array(
                fingerprint=pa.array(
                    map(xxhash.xxh3_128_digest, ngram_sets), pa.binary()
                ),
                size=pa.array(map(len, ngram_sets), pa.int64()),
                buckets=pa.array(list(_compute_lsh_buckets(ngram_sets, bands, rows))),
            )

    signature = apply_text_udf(compute_chunk_signatures, _SIGNATURE_SCHEMA).alias(
        "signature"
    )
    return (
        with_small_arrow_batches(docs)
        .select(row_key().alias("row_key"), signature)
        .select("row_key", "signature.*")
    )


def _build_nodes(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct n-gram set, with a node id, its document count and its minimum row key."""
    return (
        signatures.groupBy("fingerprint")
        .agg(
            F.min("row_key").alias("row_key"),
            count("*").alias("copies"),
            any_value("size").alias("size"),
            any_value("buckets").alias("buckets"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _get_shared_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return one row per node and bucket, with the bucket size (``crowd``), excluding single-node buckets."""
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    return skew_safe_join(
        node_buckets,
        node_buckets.groupBy("bucket")
        .agg(count("*").alias("crowd"))
        .filter("crowd > 1"),
        ["bucket"],
    )


def _find_candidates(
    docs: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the nodes that share a bucket, with their text, ``anchor``, ``family`` and total bucket size (``mates``).

    Variants of one text can be spread over several anchors. The largest of these is used as their common ``family``.
    """
    texts = docs.select(
        row_key().alias("row_key"), valid_utf8_text().alias("text")
    ).dropDuplicates(["row_key"])
    largest_bucket = F.max(struct("crowd", "bucket")).alias("most_crowded")
    anchors = materialise(
        members.groupBy("node").agg(largest_bucket, F.sum("crowd").alias("mates"))
    )
    family = F.max("most_crowded")["bucket"].alias("family")
    families = (
        members.join(anchors, "node").groupBy(col("bucket").alias("anchor")).agg(family)
    )
    assignments = skew_safe_join(
        anchors.select("node", "mates", col("most_crowded.bucket").alias("anchor")),
        families,
        ["anchor"],
    )
    return (
        nodes.join(assignments, "node")
        .join(texts, "row_key")
        .drop("row_key", "fingerprint", "buckets")
    )


def _required_block_count(join: JaccardJoinConfig) -> Column:
    block_fraction = greatest(
        col("size") / join.block_ngrams, lit(1 / _NODES_PER_BLOCK)
    )
    # Integer sums are order-independent, so every evaluation splits an anchor into the same blocks.
    return ceil(
        F.sum(ceil(least(block_fraction, lit(1.0)) * _NODES_PER_BLOCK))
        / _NODES_PER_BLOCK
    ).alias("blocks")


def _home_block_id() -> Column:
    return pmod(xxhash64("node"), "blocks")


def _all_block_ids() -> Column:
    return sequence(lit(0), col("blocks") - 1)


def _get_row_ngram_sets(rows: pa.Table, join: JaccardJoinConfig) -> list[np.ndarray]:
    texts = rows["text"].combine_chunks()
    return [
        ngrams
        for chunk in text_chunks(texts)
        for ngrams in _hash_ngram_sets(texts[chunk], join.ngram_words)
    ]


def _find_nodes_near_pivot(block: pa.Table, join: JaccardJoinConfig) -> pa.Table:
    """Return the nodes whose distance from the pivot is less than half of what the threshold allows.

    If two sets are missing l and m of the pivot's p n-grams and add a and b others, their similarity is at least
    (p - l - m) / (p + a + b). This reaches the threshold t whenever (l + t a) + (m + t b) <= (1 - t) p.
    """
    ngram_sets = _get_row_ngram_sets(block, join)
    pivot_ngrams = ngram_sets[block["node"].index(block["pivot"][0]).as_py()]
    intersection_sizes = np.array(
        [
            len(np.intersect1d(ngrams, pivot_ngrams, assume_unique=True))
            for ngrams in ngram_sets
        ]
    )
    distances = (
        len(pivot_ngrams)
        - intersection_sizes
        + join.threshold * (np.array(list(map(len, ngram_sets))) - intersection_sizes)
    )
    is_near_pivot = 2 * distances < (1 - join.threshold) * len(pivot_ngrams) - 1e-6
    return block.filter(is_near_pivot & block["at_home"].to_numpy()).select(
        ["node", "pivot", "copies"]
    )


def _find_core_nodes(candidates: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Return the core nodes, with their ``pivot``, of each family that spans multiple blocks."""
    pivot = F.max(struct("mates", "copies", "node"))["node"].alias("pivot")
    large_families = (
        candidates.groupBy("family")
        .agg(_required_block_count(join), pivot)
        .filter("blocks > 1")
    )
    block_ids = when(col("node") == col("pivot"), _all_block_ids()).otherwise(
        array(_home_block_id())
    )
    assignments = skew_safe_join(candidates, large_families, ["family"]).withColumn(
        "block", explode(block_ids)
    )
    rows = assignments.select(
        "pivot",
        "block",
        "node",
        "copies",
        "text",
        (col("block") == _home_block_id()).alias("at_home"),
    )
    schema = "node long, pivot long, copies long"
    return rows.groupBy("pivot", "block").applyInArrow(
        lambda block: _find_nodes_near_pivot(block, join), schema
    )


def _tiles(
    candidates: DataFrame, members: DataFrame, cores: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """Replicate each candidate to every tile (block pair ``lower``, ``upper``) where it may need to be compared."""
    # Treat each core as a separate anchor.
    anchor = struct(
        coalesce("pivot", "anchor").alias("name"),
        col("pivot").isNotNull().alias("is_core"),
    )
    anchors = candidates.join(cores, "node", "left").select(
        "node", "size", anchor.alias("anchor")
    )
    anchors = materialise(
        skew_safe_join(
            anchors,
            anchors.groupBy("anchor").agg(_required_block_count(join)),
            ["anchor"],
        )
    )
    home_blocks = anchors.select(
        "node", struct("anchor", _home_block_id().alias("block")).alias("home")
    )

    bucket_anchors = (
        members.join(anchors, "node").select("bucket", "anchor", "blocks").distinct()
    )
    targets = (
        skew_safe_join(members, bucket_anchors, ["bucket"])
        .select("node", "anchor", "blocks")
        .distinct()
        .join(home_blocks, "node")
    )
    targets = targets.filter("NOT (anchor.is_core AND anchor = home.anchor)").join(
        candidates.drop("anchor"), "node"
    )
    home_block = col("home")
    target_block = struct("anchor", "block")
    # In a single-block tile all nodes have side 0; in a two-block tile the sides are 1 and -1.
    side = (
        when(home_block < target_block, 1)
        .when(home_block > target_block, -1)
        .otherwise(0)
    )
    return targets.withColumn("block", explode(_all_block_ids())).select(
        least(home_block, target_block).alias("lower"),
        greatest(home_block, target_block).alias("upper"),
        side.alias("side"),
        *("node", "copies", "text"),
    )


def _compute_intersection_sizes(ngram_sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes from the incidence matrix of n-grams that occur in multiple sets."""
    ngrams = np.concatenate(ngram_sets)
    order = np.argsort(ngrams)
    _, counts = count_values(ngrams)
    set_ids = counts_to_group_ids(list(map(len, ngram_sets)))[order][
        np.repeat(counts > 1, counts)
    ]
    ngram_ids = counts_to_group_ids(counts[counts > 1])
    intersection_sizes = np.zeros((len(ngram_sets), len(ngram_sets)))
    chunk_width = math.ceil(_MAX_MATRIX_CELLS / len(ngram_sets))
    for start in range(0, np.count_nonzero(counts > 1), chunk_width):
        chunk = slice(*np.searchsorted(ngram_ids, [start, start + chunk_width]))
        incidence = np.zeros(
            (len(ngram_sets), ngram_ids[chunk][-1] - start + 1), np.float32
        )
        incidence[set_ids[chunk], ngram_ids[chunk] - start] = 1
        intersection_sizes += incidence @ incidence.T
    return intersection_sizes


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, given a symmetric adjacency matrix."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = min_labels[min_labels]
    return labels


def _verify_candidate_pairs(tile: pa.Table, join: JaccardJoinConfig) -> pa.Table:
    """For each linked node in a tile, return its number of linked documents and the lowest node in its component."""
    tile = tile.sort_by("node")
    node, copies, side = (tile[name].to_numpy() for name in ("node", "copies", "side"))
    adjacency = (side == -side[:, None]) & (node != node[:, None])
    if adjacency.any():
        ngram_sets = _get_row_ngram_sets(tile, join)
        sizes = np.array(list(map(len, ngram_sets)))
        intersection_sizes = _compute_intersection_sizes(ngram_sets)
        adjacency &= (
            intersection_sizes / (sizes + sizes[:, None] - intersection_sizes)
            >= join.threshold
        )
    edges = pa.table(
        {
            "node": node,
            "peer": node[_find_component_roots(adjacency)],
            "links": adjacency @ copies,
        }
    )
    return edges.filter(adjacency.any(axis=1))


def _build_spanning_forests(
    docs: DataFrame, nodes: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """Return (``node``, ``peer``) edges spanning the duplicate classes, with partial ``links`` counts to sum per node."""
    members = materialise(_get_shared_bucket_members(nodes))
    candidates = materialise(_find_candidates(docs, nodes, members))
    cores = materialise(_find_core_nodes(candidates, join))
    tiles = _tiles(candidates, members, cores, join).groupBy("lower", "upper")
    verified_edges = tiles.applyInArrow(
        lambda tile: _verify_candidate_pairs(tile, join),
        "node long, peer long, links long",
    )
    cores_with_size = skew_safe_join(
        cores, cores.groupBy("pivot").agg(F.sum("copies").alias("documents")), ["pivot"]
    )
    return verified_edges.union(
        cores_with_size.select("node", "pivot", col("documents") - col("copies"))
    )


def _build_duplicate_classes(
    docs: DataFrame, signatures: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """For each distinct n-gram set, return the first row and size of its class, and its link count per document."""
    nodes = materialise(_build_nodes(signatures))
    forests = materialise(_build_spanning_forests(docs, nodes, join))
    roots = connected_components(forests.filter("node != peer"))
    link_counts = forests.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    labelled_nodes = materialise(
        nodes.join(roots, "node", "left")
        .join(link_counts, "node", "left")
        .select(
            "fingerprint",
            "row_key",
            "copies",
            coalesce("root", "node").alias("root"),
            n_links.alias("n_links"),
        )
    )
    classes = labelled_nodes.groupBy("root").agg(
        F.min("row_key").alias("first_row"), F.sum("copies").alias("class_size")
    )
    return skew_safe_join(
        labelled_nodes.select("fingerprint", "root", "n_links"), classes, ["root"]
    )


def find_near_duplicates(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each input row.

    Two rows are linked if the Jaccard similarity of their word n-gram sets reaches the threshold, which includes exact
    copies and duplicate rows. A class is a connected component of links, identified by its smallest id (nulls sort
    lowest). A text shorter than one n-gram is treated as a single n-gram. A text with no words, such as a null or empty
    one, is linked only to identical texts. Empty input gives an empty result.
    """
    signatures = materialise(_compute_signatures(docs, join))
    with_classes = skew_safe_join(
        signatures, _build_duplicate_classes(docs, signatures, join), ["fingerprint"]
    )
    return with_classes.select(
        "row_key.doc_id",
        col("first_row.doc_id").alias("class_id"),
        "class_size",
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep exactly one row per duplicate class (smallest id, then smallest digest), preserving all columns."""
    classes = _build_duplicate_classes(
        docs, materialise(_compute_signatures(docs, join)), join
    )
    return filter_by_row_keys(
        docs, classes.select(col("first_row").alias("row_key")).distinct()
    )
