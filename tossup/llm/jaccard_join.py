"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Exact duplicates are collapsed into one node, which gets one hash per band.
2. Nodes are shuffled on those hashes. Buckets with identical members are deduplicated, keeping the
   first.
3. Each bucket is split into blocks of bounded size, and each pair of blocks forms a tile, so a
   near-duplicate cluster of any size is spread over many tasks without being capped.
4. Each tile verifies, on the full n-gram sets, the pairs that share no earlier band. It emits only
   per-node link counts and a spanning forest, so pairs are materialized as rows only on request.

A large near-duplicate cluster would still have quadratic cost. But Jaccard distance is a metric, so
texts within half the maximum distance of the same consensus set are all linked. Every candidate is
therefore first compared, on its full n-gram set, with the consensus of its largest bucket. Those
that are close enough form a *clique*, whose internal pairs need no verification.

Texts without a candidate match are never shuffled: a Bloom filter separates them map-side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tossup.llm.batches import slice_by_text_size
from tossup.llm.components import find_component_roots
from tossup.llm.expressions import ROW_KEY, row_key, text_or_empty, row_struct
from tossup.llm.minhash import (
    Banding,
    band_hashes,
    jaccard_matrix,
    similarity_to_consensus,
)
from tossup.operators.bloom import might_match
from tossup.operators.columns import with_costly_column
from tossup.operators.joins import aggregate_for_skew_join
from tossup.session import measured_broadcasts
from tossup.sources.scratch import materialize, shuffles_released

_SLICE_BYTES = 1 << 20
_BUCKET_COLUMNS = ["band", "hash"]


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose word ``n``-gram sets have a similarity of at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs
    with higher probability. There are no false positives. A block holds about ``block_texts`` texts
    or ``block_bytes`` bytes, whichever limit is reached first; neither affects the result.

    The input must have ``doc_id`` and ``text``. Words are split on ASCII whitespace and compared
    without normalization. A text with fewer than ``n`` words is a single n-gram, so null, empty and
    blank texts are duplicates of each other. Very long texts are compared in full, in their own
    block if necessary. Every row counts as a document, including duplicate rows and rows with a
    null id. Empty input returns no rows.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_texts: int = 1024
    block_bytes: int = 4 << 20
    seed: int = 0

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``class_id`` and ``n_links`` for each document.

        A class is a connected component of the similarity graph, identified by its smallest id.
        ``n_links`` counts the other documents similar to this one, including exact duplicates.
        Extra columns are ignored.
        """
        with shuffles_released(docs.sparkSession), measured_broadcasts(
            docs.sparkSession
        ):
            rows, nodes = self._nodes(docs)
            labelled = materialize(self._labelled(docs, nodes))
        return (
            rows.select("key.*")
            .join(labelled.hint("shuffle_merge"), "digest")
            .select("doc_id", F.col("leader.doc_id").alias("class_id"), "n_links")
        )

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Deduplicate, keeping the full row with the smallest id in each class (nulls last)."""
        with shuffles_released(docs.sparkSession), measured_broadcasts(
            docs.sparkSession
        ):
            linked = materialize(
                self._labelled(docs, self._nodes(docs)[1]).filter("n_links > 0")
            )
        canonical_keys = linked.filter("digest = leader.digest").selectExpr(
            "leader AS key"
        )
        keyed = _with_row_key(docs, row_struct(docs)).select("row", "key", "key.digest")

        # The anti join recovers unlinked rows that are Bloom filter false positives.
        might_be_linked = might_match(linked.select("digest"))
        candidates = keyed.filter(might_be_linked)
        singletons = keyed.filter(~might_be_linked).unionByName(
            candidates.join(linked, "digest", "left_anti")
        )
        row_number = F.row_number().over(
            Window.partitionBy("key").orderBy(F.col("row").cast("string"))
        )
        canonical_rows = candidates.filter(might_match(canonical_keys)).join(
            canonical_keys, "key", "left_semi"
        )
        deduplicated = canonical_rows.withColumn("place", row_number).filter(
            "place = 1"
        )
        return (
            singletons.select("row").union(deduplicated.select("row")).select("row.*")
        )

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``similarity`` for linked pairs of distinct texts.

        Each text is represented by its smallest id. A cluster of m near-duplicates produces about
        m² / 2 rows, which `classes` avoids.
        """

        def find_tile_pairs(tile: pa.Table) -> pa.Table:
            left, right, similarity = self._links(tile)
            ids = tile["doc_id"]
            return pa.table(
                {"a": ids.take(left), "b": ids.take(right), "similarity": similarity}
            )

        with measured_broadcasts(docs.sparkSession):
            candidates = self._candidates(docs, self._nodes(docs)[1])
            tiles = self._tiles(
                candidates.withColumn("clique", F.lit(None).cast("binary"))
            )
        matches = tiles.applyInArrow(
            find_tile_pairs, "a long, b long, similarity double"
        )
        ids = F.array_sort(F.array("a", "b"))
        return matches.select(
            ids[0].alias("left_id"), ids[1].alias("right_id"), "similarity"
        )

    def _nodes(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all row keys, and each distinct text's minimum key, row count and band hashes."""
        banding = Banding.for_recall(self.threshold, self.recall, self.max_hashes)

        def hash_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_by_text_size(batches, _SLICE_BYTES):
                hashes = band_hashes(batch["text"], self.n, banding, self.seed)
                yield pa.record_batch({"key": batch["key"], "hashes": list(hashes)})

        texts = docs.select(row_key(), text_or_empty().alias("text"))
        rows = materialize(
            texts.mapInArrow(hash_partition, f"{ROW_KEY}, hashes array<long>")
        )
        nodes = rows.groupBy("key.digest").agg(
            F.min("key").alias("key"),
            F.count("*").alias("copies"),
            F.first("hashes").alias("hashes"),
        )
        return rows, materialize(
            nodes.withColumn("node", F.monotonically_increasing_id())
        )

    def _blocks(self, texts: Column, size: Column) -> Column:
        """Return the number of blocks needed for a given text count and total ``size`` in bytes."""
        return F.least(
            F.ceil(F.greatest(texts / self.block_texts, size / self.block_bytes)), texts
        )

    def _candidates(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return the nodes that share an LSH bucket, with their ``text`` and shared ``buckets``."""
        entries = nodes.select(
            "node", "key.bytes", F.posexplode("hashes").alias(*_BUCKET_COLUMNS)
        )
        member_fingerprint = [
            F.bit_xor(F.xxhash64("node", F.lit(salt))) for salt in range(2)
        ]
        buckets = (
            entries.groupBy(*_BUCKET_COLUMNS)
            .agg(
                F.count("*").alias("size"),
                self._blocks(F.count("*"), F.sum("bytes")).alias("blocks"),
                F.array(*member_fingerprint).alias("members"),
            )
            .filter("size > 1")
            .groupBy("members", "size", "blocks")
            .agg(F.min("band").alias("band"), F.min_by("hash", "band").alias("hash"))
        )
        node_buckets = (
            entries.join(buckets, _BUCKET_COLUMNS)
            .groupBy("node")
            .agg(
                F.collect_list(F.struct("size", "blocks", *_BUCKET_COLUMNS)).alias(
                    "buckets"
                )
            )
        )
        candidate_nodes = materialize(nodes.join(node_buckets, "node"))
        texts = (
            _with_row_key(docs)
            .filter(might_match(candidate_nodes.select("key")))
            .drop("doc_id")
        )
        candidates = texts.join(candidate_nodes, "key").dropDuplicates(["key"])
        columns = [
            "node",
            "key.doc_id",
            "key.bytes",
            "copies",
            "hashes",
            "text",
            "buckets",
        ]
        return materialize(candidates.select(columns))

    def _cliques(self, candidates: DataFrame) -> DataFrame:
        """Return ``node``, ``copies`` and ``clique`` for nodes close to their block's consensus."""

        def find_clique(block: pa.Table) -> pa.Table:
            clique, similarity = similarity_to_consensus(
                block["text"].combine_chunks(), self.n
            )
            members = block.filter(similarity > (1 + self.threshold) / 2).select(
                ["node", "copies"]
            )
            return members.append_column("clique", pa.repeat(clique, len(members)))

        with_largest_bucket = candidates.select(
            "node", "copies", "text", F.array_max("buckets").alias("bucket")
        )
        block = F.pmod(F.xxhash64("node"), "bucket.blocks")
        blocks = with_largest_bucket.withColumn("block", block).groupBy(
            "bucket", "block"
        )
        return materialize(
            blocks.applyInArrow(find_clique, "node long, copies long, clique binary")
        )

    def _tiles(self, candidates: DataFrame) -> GroupedData:
        """Group the candidates by bucket and block pair.

        A bucket's largest clique occupies its last blocks, which are paired only with the preceding
        ``open`` blocks.
        """
        entries = candidates.select("node", "bytes", "clique", F.inline("buckets"))
        entries = entries.join(self._layouts(entries), _BUCKET_COLUMNS)
        n_open = F.col("open")
        n_main = F.zeroifnull("main_blocks")
        is_main = F.col("clique") == F.col("main")
        node_hash = F.xxhash64("node")
        block = F.when(is_main, n_open + F.pmod(node_hash, n_main)).otherwise(
            F.pmod(node_hash, n_open)
        )
        n_paired_blocks = F.when(is_main, n_open).otherwise(n_open + n_main)
        assignment = F.struct(
            *_BUCKET_COLUMNS, block.alias("block"), n_paired_blocks.alias("n_met")
        )
        assignments = (
            entries.filter(n_paired_blocks > 0)
            .groupBy("node")
            .agg(F.collect_list(assignment).alias("seats"))
        )
        entries = (
            candidates.join(materialize(assignments).hint("shuffle_merge"), "node")
            .select(
                "node",
                "doc_id",
                "copies",
                "clique",
                "hashes",
                "text",
                F.inline("seats"),
            )
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_met") - 1)))
        )
        tile_keys = {
            "low": F.least("block", "other"),
            "high": F.greatest("block", "other"),
        }
        return entries.withColumns(tile_keys).groupBy(*_BUCKET_COLUMNS, *tile_keys)

    def _layouts(self, entries: DataFrame) -> DataFrame:
        """Return each bucket's largest clique (``main``) and block counts.

        ``main_blocks`` counts the blocks for that clique, and ``open`` those for all other nodes.
        """
        clique_sizes = entries.groupBy(*_BUCKET_COLUMNS, "clique").agg(
            F.expr("count(*) AS texts"), F.expr("sum(bytes) AS bytes")
        )
        largest = F.max(
            F.when(F.isnotnull("clique"), F.struct("texts", "bytes", "clique"))
        )
        remaining = (
            F.sum(name) - F.zeroifnull(largest[name]) for name in ("texts", "bytes")
        )
        layouts = clique_sizes.groupBy(*_BUCKET_COLUMNS).agg(
            largest["clique"].alias("main"),
            self._blocks(largest["texts"], largest["bytes"]).alias("main_blocks"),
            self._blocks(*remaining).alias("open"),
        )
        return materialize(layouts)

    def _links(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return left indices, right indices and similarities of links assigned to this tile."""
        block = tile["block"].to_numpy()
        band, low, high = (tile[name][0].as_py() for name in ("band", "low", "high"))
        left = np.flatnonzero(block == low)
        right = np.flatnonzero(block == high)
        pair_mask = (left[:, None] < right) | (low != high)
        hashes = (
            tile["hashes"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        for earlier_hashes in hashes.T[:band]:
            pair_mask &= earlier_hashes[left, None] != earlier_hashes[right]
        clique = (
            tile["clique"]
            .combine_chunks()
            .dictionary_encode()
            .indices.fill_null(-1)
            .to_numpy()
        )
        pair_mask &= (clique[left, None] != clique[right]) | (clique[right] < 0)
        left_mask = pair_mask.any(axis=1)
        right_mask = pair_mask.any(axis=0)
        left = left[left_mask]
        right = right[right_mask]
        pair_mask = pair_mask[np.ix_(left_mask, right_mask)]
        if not pair_mask.size:
            return left, right, np.empty(0)
        row_indices = np.union1d(left, right)
        texts = tile["text"].take(row_indices).combine_chunks()
        similarity = jaccard_matrix(
            texts, self.n, *map(row_indices.searchsorted, (left, right))
        )
        i, j = np.nonzero(pair_mask & (similarity >= self.threshold))
        return left[i], right[j], similarity[i, j]

    def _labelled(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return each distinct text's ``digest``, ``n_links`` and the minimum key of its class."""

        def summarize_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("node")
            left, right, _ = self._links(tile)
            node = tile["node"].to_numpy()
            copies = tile["copies"].to_numpy()
            src = np.concatenate([left, right])
            dst = np.concatenate([right, left])
            link_counts = np.bincount(src, copies[dst], len(tile)).astype(np.int64)
            root = node[_connected_components(len(tile), src, dst)]
            return pa.table({"node": node, "root": root, "links": link_counts}).filter(
                link_counts > 0
            )

        candidates = self._candidates(docs, nodes)
        cliques = self._cliques(candidates)
        tiles = self._tiles(candidates.join(cliques.drop("copies"), "node", "left"))
        totals = aggregate_for_skew_join(
            cliques,
            ["clique"],
            F.expr("min(node) AS root"),
            F.expr("sum(copies) AS total"),
        )
        clique_edges = cliques.join(totals, "clique").selectExpr(
            "node", "root", "total - copies"
        )
        tile_edges = tiles.applyInArrow(
            summarize_tile, "node long, root long, links long"
        )
        edges = materialize(tile_edges.union(clique_edges))
        linked = (
            edges.groupBy("node")
            .agg(F.sum("links").alias("links"))
            .join(find_component_roots(edges.filter("root < node")), "node", "left")
            .join(nodes.select("node", "key"), "node")
            .withColumn("root", F.coalesce("root", "node"))
        )
        canonical_keys = materialize(
            linked.groupBy("root").agg(F.min("key").alias("leader"))
        )
        return nodes.join(
            linked.drop("key").join(canonical_keys, "root"), "node", "left"
        ).select(
            "digest",
            F.coalesce("leader", "key").alias("leader"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )


def _with_row_key(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    texts = docs.select("doc_id", text_or_empty().alias("text"), *extra_columns)
    return with_costly_column(texts, "key", row_key())


def _connected_components(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each tile row with the smallest index in its component. Edges must be symmetric."""
    labels = np.arange(size)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    return labels
