"""Near-duplicate detection using MinHash LSH, odd sketches (Mitzenmacher et al., 2014) and exact verification.

1. Documents with identical shingle sets are collapsed into one node.
2. Nodes that match on a MinHash band share an LSH bucket. Similar nodes share several buckets, so each node can skip
   its few largest ones, which are dominated by boilerplate.
3. The MinHash samples are also hashed into a parity bitmap (odd sketch). The popcount of the XOR of two sketches
   estimates high similarities accurately, and prunes most candidates before any text is shuffled.
4. The remaining pairs are verified on their full shingle sets, and the edges are grouped into connected components.

Bucket members are first compared with the bucket's smallest node, which connects a large duplicate group in linear
time. Only the outliers, the nodes still outside the bucket's main component, are then compared with the other members.
A bucket with many outliers is first split by its members' rarest shingles. The remaining comparisons run in tiles of
bounded size, which hold sketches and shingle hashes and emit only edges that merge two components.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from riskloom.functions.expressions import total
from riskloom.llm.chunks import (
    DOC_KEY_FIELD,
    combined,
    encoded,
    hash_words,
    map_chunks,
    reduce_sliding_windows,
)
from riskloom.llm.components import connected_components
from riskloom.llm.corpus import select_keyed_text
from riskloom.llm.joins import (
    TILE_KEY,
    join_lookup,
    broadcast_if_small,
    assign_tiles,
    exclude_documents,
)
from riskloom.llm.rare_shingles import split_oversized_bucket
from riskloom.operators.frames import aggregate
from riskloom.runtime import release, get_shuffle_partitions, store

# Probability that LSH misses a pair exactly at the threshold, and the sketch margin that gives a similar miss rate.
FALSE_NEGATIVE_PROBABILITY = 1e-6
MARGIN_STDDEVS = 5


@dataclass(frozen=True)
class MinHashConfig:
    """Jaccard similarity threshold and signature sizes for near-duplicate detection."""

    percent: int = 75
    shingle_words: int = 5
    bands: int = 64
    band_samples: int = 4
    sketch_bits: int = 1024
    # Approximate number of shingles on each side of a tile.
    tile_shingles: int = 250_000
    # Buckets with more outliers than this are split before pairwise comparison. Does not affect results.
    crowd: int = 500

    @property
    def samples(self) -> int:
        """The number of MinHash samples per document."""
        return self.bands * self.band_samples

    def links(self, overlap: int, size: int, other_size: int) -> bool:
        """Return whether two sets sharing ``overlap`` shingles meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def spare_buckets(self) -> int:
        """Return how many buckets a node can skip, given that a matching pair almost certainly shares more."""
        p_band = (self.percent / 100) ** self.band_samples
        pmf = (
            math.comb(self.bands, n) * p_band**n * (1 - p_band) ** (self.bands - n)
            for n in range(self.bands)
        )
        return max(
            sum(tail <= FALSE_NEGATIVE_PROBABILITY for tail in accumulate(pmf)) - 1, 0
        )

    def max_odd_bits(self) -> int:
        """Return a probabilistic upper bound on the Hamming distance between the odd sketches of a matching pair."""
        jaccard = self.percent / 100
        bits = self.sketch_bits
        load = 4 * self.samples * (1 - jaccard) / bits
        sampling_var = 4 * self.samples * jaccard * (1 - jaccard) * math.exp(-2 * load)
        hashing_var = bits / 4 * (1 - (1 + 2 * load) * math.exp(-2 * load))
        return math.ceil(
            bits / 2 * (1 - math.exp(-load))
            + MARGIN_STDDEVS * math.sqrt(sampling_var + hashing_var)
        )


def hash_shingles(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A non-empty text under ``width`` words is one shingle."""
    words, counts = hash_words([text.lower() for text in texts])
    padded = np.insert(words, np.repeat(np.cumsum(counts), width - 1), 0)
    windows = reduce_sliding_windows(padded, width, combined)
    starts = np.cumsum(counts + width - 1) - (counts + width - 1)
    sizes = np.maximum(counts - width + 1, counts > 0)
    sorted_hashes = (
        np.sort(windows[start : start + size])
        for start, size in zip(starts, sizes, strict=True)
    )
    return [
        np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        for hashes in sorted_hashes
    ]


def compute_minhash_samples(
    shingle_sets: list[np.ndarray], n_samples: int
) -> np.ndarray:
    """Return one row per set with its minimum under each of ``n_samples`` permutations, or zeros if it is empty."""
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    elements = np.concatenate(shingle_sets).astype(np.uint32) | 1
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    factors = (
        combined(np.arange(n_samples, dtype=np.uint64), np.uint64(1)).astype(np.uint32)
        | 1
    )
    minhashes = np.zeros((len(shingle_sets), n_samples), np.uint64)
    minhashes[sizes > 0] = np.array(
        [np.minimum.reduceat(elements * factor, starts) for factor in factors]
    ).T
    return minhashes


def build_odd_sketches(samples: np.ndarray, n_bits: int) -> np.ndarray:
    """Build one parity bitmap per row, packed into 64-bit words, in which each sample flips one bit."""
    n_rows, n_samples = samples.shape
    bit_indices = (
        combined(samples, np.arange(n_samples, dtype=np.uint64)) % np.uint64(n_bits)
    ).astype(np.int64)
    flip_counts = np.bincount(
        (bit_indices + n_bits * np.arange(n_rows)[:, None]).ravel(),
        minlength=n_rows * n_bits,
    )
    return np.packbits(flip_counts.reshape(n_rows, n_bits) & 1, axis=1).view(np.int64)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel().view(np.int64))


def compute_signatures(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each row's ``doc_key``, ``n_shingles``, ``shingle_set`` digest, LSH ``buckets`` and odd ``sketch``."""

    def compute_chunk_signatures(chunk: pa.RecordBatch) -> tuple:
        shingle_sets = hash_shingles(encoded(chunk), config.shingle_words)
        samples = compute_minhash_samples(shingle_sets, config.samples)
        buckets = np.arange(config.bands, dtype=np.uint64)
        for band_column in np.split(samples, config.band_samples, axis=1):
            buckets = combined(buckets, band_column)
        return (
            chunk.column("doc_key"),
            [len(hashes) for hashes in shingle_sets],
            [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets],
            _to_list_array(buckets),
            _to_list_array(build_odd_sketches(samples, config.sketch_bits)),
        )

    schema = f"{DOC_KEY_FIELD}, n_shingles long, shingle_set binary, buckets array<long>, sketch array<long>"
    return map_chunks(texts, compute_chunk_signatures, schema)


def _build_shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(width, len(words)))), strict=False)
    )


def _verify_candidate_pairs(
    pairs: DataFrame, candidates: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return the (``node``, ``other_node``) pairs whose exact Jaccard similarity meets the threshold."""

    def verify_chunk(chunk: pa.RecordBatch) -> tuple:
        is_match = []
        for texts in zip(encoded(chunk), encoded(chunk, "other_text"), strict=True):
            left, right = (
                _build_shingle_set(text, config.shingle_words) for text in texts
            )
            is_match.append(config.links(len(left & right), len(left), len(right)))
        return chunk.column("node").filter(is_match), chunk.column("other_node").filter(
            is_match
        )

    other_texts = candidates.selectExpr("node AS other_node", "text AS other_text")
    other_texts = other_texts.join(
        broadcast_if_small(pairs.select("other_node").distinct()), "other_node"
    )
    texts = join_lookup(pairs, other_texts, "other_node").join(
        candidates.select("node", "text").hint("merge"), "node"
    )
    return map_chunks(texts, verify_chunk, "node long, other_node long")


def _build_bucket_members(nodes: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each candidate ``node`` with the LSH ``buckets`` to probe, skipping its largest ones."""
    entries = nodes.selectExpr("node", "explode(buckets) AS bucket")
    shared_buckets = aggregate(entries, ["bucket"], {"members": "count(*)"}).filter(
        "members > 1"
    )
    buckets_by_size = {
        "buckets": "sort_array(collect_list(struct(members, bucket))).bucket"
    }
    node_buckets = aggregate(
        join_lookup(entries, shared_buckets, "bucket"), ["node"], buckets_by_size
    )
    n_skipped = config.spare_buckets()
    return node_buckets.filter(f"size(buckets) > {n_skipped}").selectExpr(
        "node", f"slice(buckets, 1, size(buckets) - {n_skipped}) AS buckets"
    )


def _find_tile_edges(tile: pa.Table, config: MinHashConfig) -> pa.Table:
    """Return enough edges between roots to connect a tile's outliers to their matches, nearest sketches first."""
    shingle_sets = [
        hashes.values.to_numpy().view(np.uint64) for hashes in tile["shingles"]
    ]
    sketches = (
        tile["sketch"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(shingle_sets), -1)
    )
    nodes, roots, is_outlier = (
        tile[name].to_numpy().copy() for name in ("node", "root", "is_stray")
    )
    in_main = tile["in_main"].to_numpy()
    max_distance = config.max_odd_bits()
    edges = []
    for i in np.flatnonzero(is_outlier):
        candidates = np.flatnonzero(
            ~is_outlier & (roots != roots[i]) & (in_main | (nodes < nodes[i]))
        )
        distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(axis=1)
        probe = shingle_sets[i]
        for j in candidates[
            np.argsort(distances)[: np.count_nonzero(distances <= max_distance)]
        ]:
            if roots[j] != roots[i]:
                overlap = np.count_nonzero(
                    probe.take(probe.searchsorted(shingle_sets[j]), mode="clip")
                    == shingle_sets[j]
                )
                if config.links(overlap, len(probe), len(shingle_sets[j])):
                    edges.append(sorted([roots[i], roots[j]]))
                    roots[roots == edges[-1][1]] = edges[-1][0]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "other_node"]
    )


def _find_star_edges(
    non_first_members: DataFrame, candidates: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return the verified edges between each bucket's ``first`` node and its other members."""
    distance_expr = total(
        [
            f"bit_count(sketch[{i}] ^ other_sketch[{i}])"
            for i in range(config.sketch_bits // 64)
        ]
    )
    sketches = candidates.select("node", "sketch")
    star_pairs = store(
        non_first_members.selectExpr("node", "first AS other_node").distinct()
    )
    star_pairs = join_lookup(
        star_pairs, sketches.toDF("other_node", "other_sketch"), "other_node"
    ).join(sketches, "node")
    pairs = store(
        star_pairs.filter(f"{distance_expr} <= {config.max_odd_bits()}").select(
            "node", "other_node"
        )
    )
    return _verify_candidate_pairs(pairs, candidates, config)


def _with_shingles(
    nodes: DataFrame, candidates: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return each distinct ``node`` and ``root`` with its ``sketch`` and hashed ``shingles``."""

    def hash_chunk(chunk: pa.RecordBatch) -> tuple:
        shingle_sets = [
            hashes.view(np.int64)
            for hashes in hash_shingles(encoded(chunk), config.shingle_words)
        ]
        return (
            chunk.column("node"),
            chunk.column("root"),
            chunk.column("sketch"),
            shingle_sets,
        )

    texts = candidates.select("node", "sketch", "text").join(
        broadcast_if_small(nodes.select("node", "root").distinct()), "node"
    )
    return map_chunks(
        texts,
        hash_chunk,
        "node long, root long, sketch array<long>, shingles array<long>",
    )


def _split_oversized_buckets(
    members: DataFrame, candidates: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Split buckets with too many outliers into sub-buckets and return the updated membership."""
    outlier_counts = aggregate(
        members.filter("NOT in_main"), ["bucket"], {"strays": "count(*)"}
    )
    oversized_buckets = outlier_counts.filter(f"strays > {config.crowd}")
    if oversized_buckets.isEmpty():
        return members
    flagged = join_lookup(members, oversized_buckets, "bucket", "left")
    to_split, unchanged = (
        flagged.filter(f"strays IS {null_check}").drop("strays")
        for null_check in ("NOT NULL", "NULL")
    )
    shingle_sets = store(_with_shingles(to_split, candidates, config).drop("sketch"))
    split_members = to_split.join(
        broadcast_if_small(split_oversized_bucket(shingle_sets, config.percent)), "node"
    )
    release(shingle_sets)
    return store(
        unchanged.unionByName(
            split_members.selectExpr(
                "xxhash64(bucket, part) AS bucket", "* EXCEPT (bucket, part)"
            )
        )
    )


def _find_cross_component_edges(
    non_first_members: DataFrame,
    roots: DataFrame,
    candidates: DataFrame,
    config: MinHashConfig,
) -> DataFrame:
    """Return the edges that connect different components within a bucket."""
    with_roots = non_first_members.filter("members > 2").join(
        broadcast_if_small(roots), "node", "left"
    )
    with_roots = with_roots.selectExpr("bucket", "node", "coalesce(root, node) AS root")
    root_counts = aggregate(with_roots, ["bucket", "root"], {"members": "count(*)"})
    bucket_stats = aggregate(
        root_counts,
        ["bucket"],
        {"main": "max(struct(members, root)).root", "roots": "count(*)"},
    )
    # Buckets with the same main component contain mostly the same nodes, so merge them and search once.
    members = join_lookup(
        with_roots, bucket_stats.filter("roots > 1"), "bucket"
    ).selectExpr("main AS bucket", "node", "root")
    members = members.distinct().join(candidates.select("node", "n_shingles"), "node")
    members = _split_oversized_buckets(
        store(members.selectExpr("*", "root = bucket AS in_main")), candidates, config
    )
    members = store(
        members.join(
            _with_shingles(members, candidates, config).hint("merge"), ["node", "root"]
        )
    )

    # Apply a minimum size: a short text still takes a row of the tile, and its sketch is compared with all the others.
    size_expr = f"greatest(n_shingles, {config.samples})"
    outliers, others = assign_tiles(
        members.filter("NOT in_main"), members, "node", config.tile_shingles, size_expr
    )
    tiles = outliers.selectExpr("*", "true AS is_stray").unionByName(
        others.selectExpr("*", "false AS is_stray")
    )
    tiles = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), *TILE_KEY
    ).groupBy(*TILE_KEY)
    return tiles.applyInArrow(
        lambda tile: _find_tile_edges(tile, config), "node long, other_node long"
    )


def _find_components(
    texts: DataFrame, nodes: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return the component ``root`` of every ``node`` that is connected to a smaller node."""
    probes = nodes.select("node", "doc_key", "n_shingles", "sketch")
    probes = store(
        probes.join(broadcast_if_small(_build_bucket_members(nodes, config)), "node")
    )
    candidates = texts.join(broadcast_if_small(probes.drop("buckets")), "doc_key")
    candidates = store(candidates.drop("doc_key").dropDuplicates(["node"]))

    members = probes.selectExpr("node", "explode(buckets) AS bucket")
    bucket_stats = aggregate(
        members, ["bucket"], {"first": "min(node)", "members": "count(*)"}
    ).filter("members > 1")
    non_first_members = store(
        join_lookup(members, bucket_stats, "bucket").filter("node <> first")
    )
    roots = connected_components(
        _find_star_edges(non_first_members, candidates, config)
    )
    return connected_components(
        roots.union(
            _find_cross_component_edges(non_first_members, roots, candidates, config)
        )
    )


def find_near_duplicate_groups(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return each row's ``doc_key``, ``n_shingles``, ``component_id`` (the smallest id in its group) and ``kept``.

    Text is split on ASCII whitespace and only A to Z are lowercased. A text shorter than a shingle counts as one
    shingle, and a text without words matches nothing. A row is kept if its id equals the component id, so all rows
    with that id are kept, and a row with a null id is kept only if every id in its component is null.
    """
    texts = select_keyed_text(docs)
    signatures = store(
        compute_signatures(texts, config).selectExpr(
            "*", "monotonically_increasing_id() AS node"
        )
    )
    shingle_sets = aggregate(
        signatures.filter("n_shingles > 0"),
        ["shingle_set"],
        {"first": "min(node)", "copies": "count(*)"},
    )
    signatures = join_lookup(
        signatures,
        shingle_sets.filter("copies > 1").drop("copies"),
        "shingle_set",
        "left",
    )
    roots = _find_components(
        texts,
        signatures.filter("n_shingles > 0 AND coalesce(first, node) = node"),
        config,
    )

    rows = signatures.selectExpr(
        "doc_key", "n_shingles", "coalesce(first, node) AS node"
    )
    rows = join_lookup(rows, roots, "node", "left")
    rows = store(
        rows.selectExpr("doc_key", "n_shingles", "coalesce(root, node) AS root")
    )
    groups = aggregate(
        rows, ["root"], {"smallest": "min(doc_key.doc_id)", "members": "count(*)"}
    )
    return join_lookup(rows, groups.filter("members > 1"), "root", "left").selectExpr(
        "doc_key",
        "n_shingles",
        "coalesce(smallest, doc_key.doc_id) AS component_id",
        "doc_key.doc_id <=> component_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping one document per group found by :func:`find_near_duplicate_groups`."""
    return exclude_documents(
        docs, find_near_duplicate_groups(docs, config).filter("NOT kept")
    )
