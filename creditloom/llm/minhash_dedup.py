"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets collapse into one node, so exact duplicates form no pairs.
2. Each node is indexed under every (coordinate, value) of its signature, and the length of each
   posting list is computed.
3. Prefix filtering: two nodes that match on ``m`` of ``n`` coordinates share one of their
   ``n - m + 1`` rarest posting lists. Longer lists, such as those of common phrases, are skipped
   when lists are merged, and are only probed through the signatures.
4. Collisions are counted in each remaining list, and pairs with enough matches are verified on
   their full shingle sets. Pairs stay within their task; only spanning forest edges are emitted.
5. Long lists are split into tiles, and nodes are first compared within their tile and with one
   pivot. This connects a large cluster of near duplicates in linear time. Only nodes that remain
   outside the list's largest component are then compared across tiles, so no edge is lost.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm import minhash
from creditloom.llm.components import (
    connected_components,
    with_component,
    with_component_minimum,
)
from creditloom.llm.tables import IDENTITY_COLUMNS, identity_columns, wrap_row
from creditloom.llm.workers import with_computed_columns
from creditloom.operators.lookup import lookup
from creditloom.operators.sizing import (
    SizedTable,
    measure_table,
    materialize_and_measure,
)
from creditloom.workspace import materialize_and_clean_up, materialize

# Upper bounds on the average document count and text size of a tile.
TILE_DOCUMENTS = 128
TILE_BYTES = 8 * 2**20

# Cross-tile comparisons use larger tiles, since a document is replicated once per partner tile.
PAIRED_TILE_DOCUMENTS = 512

_CELL_KEYS = ["key", "low_tile", "high_tile"]
_CANDIDATES_SCHEMA = (
    "key bigint, low_tile bigint, high_tile bigint, node bigint, component bigint, slot int, "
    "partners binary"
)


def near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    A text's shingles are its distinct n-grams of ``shingle_words`` words, after ASCII lowercasing;
    a shorter text is a single shingle. Two texts share an edge if the Jaccard similarity of their
    shingle sets is at least ``threshold``. Shingles are compared by 64-bit hash, and an edge is
    missed with probability below ``minhash.FALSE_NEGATIVE_RATE``. ``component_id`` is the smallest
    id in the connected component, and a row is ``kept`` if that equals its ``doc_id``.

    Null texts and texts without words have no shingles and no edges. Texts are never truncated.
    Rows with duplicate ids are each evaluated on their own text. A row with a null id is matched
    like any other, but is kept only if all ids in its component are null. Empty input returns no
    rows, and other columns are ignored.
    """
    is_canonical = F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
    return _with_canonical_document(documents, shingle_words, threshold).select(
        "doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``near_duplicates`` component.

    The row with the smallest id is kept once, even if the row or its id is duplicated. Only those
    duplicated rows are aggregated; no other text is shuffled if the duplicate keys can be broadcast.
    """
    with_canonical = _with_canonical_document(documents, shingle_words, threshold)
    flagged = with_canonical.select(
        "own.*", (F.col("own") == F.col("first")).alias("is_first")
    )
    key_counts = flagged.groupBy(*IDENTITY_COLUMNS, "is_first").count()
    duplicates = materialize_and_measure(
        key_counts.filter("NOT is_first OR count > 1").drop("count"), "copies"
    )
    canonical_dups = measure_table(duplicates.frame.filter("is_first"))

    rows = documents.select(*identity_columns(), wrap_row())
    deduplicated = rows.join(
        _select_identity_keys(duplicates), IDENTITY_COLUMNS, "anti"
    )
    if canonical_dups.rows:
        tiebreaker = F.col("row").dropFields("text").cast("string")
        groups = rows.join(
            _select_identity_keys(canonical_dups), IDENTITY_COLUMNS, "semi"
        ).groupBy(*IDENTITY_COLUMNS)
        deduplicated = deduplicated.unionByName(
            groups.agg(F.min_by("row", tiebreaker).alias("row"))
        )
    return deduplicated.select("row.*")


def _select_identity_keys(table: SizedTable) -> DataFrame:
    """Select the keys for a semi or anti join, with a broadcast hint if they fit.

    Otherwise hint a sort-merge join, whose skewed partitions Spark can split.
    """
    return table.frame.select(IDENTITY_COLUMNS).hint(
        "broadcast" if table.fits_broadcast() else "merge"
    )


def _with_canonical_document(
    documents: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return each row's identity (``own``) and that of its canonical document (``first``)."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1."
        )

    def assign_canonical() -> DataFrame:
        sketched = with_computed_columns(
            documents.select(
                F.struct(*identity_columns(), "doc_id").alias("own"), "text"
            ),
            "text",
            partial(minhash.sketch, shingle_words),
            "n_shingles bigint, digest binary, signature array<int>",
        )
        sketches = materialize(sketched.drop("text"), "sketches")
        sets = sketches.filter("n_shingles > 0").groupBy("digest", "n_shingles")
        sets = sets.agg(
            F.min("own").alias("first"), F.first("signature").alias("signature")
        )
        nodes = materialize(
            sets.withColumn("node", F.monotonically_increasing_id()), "sets"
        )

        components = _InvertedJoin.of(
            nodes, documents, shingle_words, threshold
        ).components()
        labeled = with_component_minimum(
            nodes.select("node", "digest", "first"), components, "first"
        )
        canonical_docs = materialize_and_measure(labeled.drop("node"), "firsts")
        return lookup(
            sketches.drop("signature"), canonical_docs, ["digest"], "own", "left"
        ).select(
            "own", "own.doc_id", "n_shingles", F.coalesce("first", "own").alias("first")
        )

    return materialize_and_clean_up(
        documents.sparkSession, assign_canonical, "near-duplicates"
    )


def _signature_prefixes(nodes: DataFrame, min_matches: int) -> DataFrame:
    """Return the ``prefix`` of each node that could have a match: its join keys, rarest first.

    A key is a signature value with its coordinate index in the low bits.
    """
    values = nodes.select(
        "node", F.posexplode("signature").alias("coordinate", "value")
    )
    key = F.col("value").cast("bigint") * minhash.NUM_PERMUTATIONS + F.col("coordinate")
    postings = values.select("node", key.alias("key"))
    key_counts = materialize_and_measure(
        postings.groupBy("key").count().filter("count > 1"), "list-lengths"
    )
    keys_by_frequency = F.sort_array(F.collect_list(F.struct("count", "key")))[
        "key"
    ].alias("keys")
    shared_keys = (
        lookup(postings, key_counts, ["key"], "node")
        .groupBy("node")
        .agg(keys_by_frequency)
    )
    prefix = F.slice("keys", 1, F.size("keys") - min_matches + 1)
    return shared_keys.filter(F.size("keys") >= min_matches).select(
        "node", prefix.alias("prefix")
    )


def _tile_count(doc_count: Column, text_bytes: Column, docs_per_tile: int) -> Column:
    return F.ceil(F.greatest(doc_count / docs_per_tile, text_bytes / TILE_BYTES))


def _assign_tile(num_tiles: Column) -> Column:
    return F.pmod(F.xxhash64("key", "node"), num_tiles)


@dataclass(frozen=True)
class _InvertedJoin:
    """Similarity self-join over ``probes``: nodes with a prefix, plus their signature and text."""

    probes: DataFrame
    shingle_words: int
    threshold: Fraction
    matches: int

    @classmethod
    def of(
        cls,
        nodes: DataFrame,
        documents: DataFrame,
        shingle_words: int,
        threshold: float,
    ) -> "_InvertedJoin":
        min_matches = minhash.required_matches(threshold)
        with_prefix = nodes.join(
            _signature_prefixes(nodes, min_matches), "node"
        ).select("*", "first.*")
        with_text = with_prefix.join(
            documents.select(*identity_columns(), "text"), IDENTITY_COLUMNS
        ).select(
            "node", "n_shingles", "signature", "prefix", F.col("text").alias("text")
        )
        probes = with_text.dropDuplicates(["node"]).withColumn(
            "text_bytes", F.octet_length("text")
        )
        exact_threshold = Fraction(threshold).limit_denominator(10**6)
        return cls(
            materialize(probes, "probes"), shingle_words, exact_threshold, min_matches
        )

    def components(self) -> SizedTable:
        posting_lists = self._lists()
        postings = lookup(self._postings(), posting_lists, ["key"], "node")
        components = connected_components(self._links(_intra_tile_cells(postings)))

        long_lists = materialize_and_measure(
            posting_lists.frame.filter("tiles > 1").select("key"), "long-lists"
        )
        if not long_lists.rows:
            return components
        postings = with_component(
            lookup(self._postings(), long_lists, ["key"], "node"), components
        )
        disconnected_lists = materialize_and_measure(
            _multi_component_lists(postings), "divided-lists"
        )
        if not disconnected_lists.rows:
            return components
        edges = self._links(
            _across_tiles(lookup(postings, disconnected_lists, ["key"], "node"))
        )
        return connected_components(edges.union(components.frame))

    def _postings(self) -> DataFrame:
        """Return one row per prefix key. ``rarer`` is a bitmask of the earlier keys' coordinates."""

        def set_coordinate_bit(mask: Column, key: Column) -> Column:
            coordinate = F.pmod(key, F.lit(minhash.NUM_PERMUTATIONS)).cast("int")
            return mask.bitwiseOR(
                F.call_function("shiftleft", F.expr("1L"), coordinate)
            )

        postings = self.probes.select("*", F.posexplode("prefix").alias("place", "key"))
        rarer_mask = F.aggregate(
            F.slice("prefix", 1, F.col("place")), F.expr("0L"), set_coordinate_bit
        )
        return postings.withColumn("rarer", rarer_mask).drop("prefix", "place", "text")

    def _lists(self) -> SizedTable:
        """Return the posting lists to merge, deduplicated by membership.

        A list with the same members as a rarer one contributes no new pairs.
        """
        list_stats = (
            self._postings()
            .groupBy("key")
            .agg(
                F.count("*").alias("length"),
                F.bit_xor(F.xxhash64("node")).alias("members_digest"),
                F.min("node").alias("pivot"),
                _tile_count(F.count("*"), F.sum("text_bytes"), TILE_DOCUMENTS).alias(
                    "tiles"
                ),
                F.sum(F.bit_count("rarer")).alias("depth"),
            )
        )
        by_membership = list_stats.filter("length > 1").groupBy(
            "members_digest", "length", "pivot", "tiles"
        )
        distinct_lists = by_membership.agg(F.min_by("key", "depth").alias("key"))
        return materialize_and_measure(
            distinct_lists.select("key", "pivot", "tiles"), "lists"
        )

    def _links(self, cells: DataFrame) -> DataFrame:
        """Return verified edges. Texts are shuffled only to cells where they have a candidate."""
        threshold = self.threshold
        min_matches = self.matches
        shingle_words = self.shingle_words
        input_columns = [
            *_CELL_KEYS,
            "tile",
            "node",
            "component",
            "n_shingles",
            "signature",
            "rarer",
        ]
        candidates = (
            cells.select(input_columns)
            .groupBy(*_CELL_KEYS)
            .applyInArrow(
                lambda cell: minhash.count_collisions(cell, threshold, min_matches),
                _CANDIDATES_SCHEMA,
            )
        )
        with_text = candidates.join(
            self.probes.select("node", "text").hint("merge"), "node"
        )
        return with_text.groupBy(*_CELL_KEYS).applyInArrow(
            lambda cell: minhash.verify_candidate_pairs(cell, threshold, shingle_words),
            "node bigint, other bigint",
        )


def _intra_tile_cells(postings: DataFrame) -> DataFrame:
    """Build one cell per tile of a posting list, replicating the list's pivot to every tile."""
    num_tiles = F.col("tiles")
    all_tiles = F.sequence(F.lit(0), num_tiles - 1)
    assigned_tile = F.array(_assign_tile(num_tiles))
    target_tiles = F.when(F.col("node") == F.col("pivot"), all_tiles).otherwise(
        assigned_tile
    )
    return postings.withColumn("tile", F.explode(target_tiles)).withColumns(
        {
            "low_tile": F.col("tile"),
            "high_tile": F.col("tile"),
            "component": F.col("node"),
        }
    )


def _multi_component_lists(postings: DataFrame) -> DataFrame:
    """Return the posting lists that span multiple components.

    ``main`` is the largest component and ``main_tiles`` its tile count. ``stray_tiles`` is the tile
    count for the remaining (minor) components combined.
    """
    component_stats = postings.groupBy("key", "component").agg(
        F.count("*").alias("documents"), F.sum("text_bytes").alias("text_bytes")
    )
    list_stats = component_stats.groupBy("key").agg(
        F.max(F.struct("documents", "text_bytes", "component")).alias("main"),
        F.sum("documents").alias("documents"),
        F.sum("text_bytes").alias("text_bytes"),
    )
    main_totals = [F.col("main.documents"), F.col("main.text_bytes")]
    minor_totals = [
        F.col("documents") - main_totals[0],
        F.col("text_bytes") - main_totals[1],
    ]
    return list_stats.filter(minor_totals[0] > 0).select(
        "key",
        F.col("main.component").alias("main"),
        _tile_count(*main_totals, PAIRED_TILE_DOCUMENTS).alias("main_tiles"),
        _tile_count(*minor_totals, PAIRED_TILE_DOCUMENTS).alias("stray_tiles"),
    )


def _across_tiles(postings: DataFrame) -> DataFrame:
    """Build cells pairing each minor-component tile with every tile of its list, itself included."""
    is_minor = F.col("component") != F.col("main")
    minor_tiles = F.col("stray_tiles")
    main_tiles = F.col("main_tiles")
    tile = F.when(is_minor, _assign_tile(minor_tiles)).otherwise(
        minor_tiles + _assign_tile(main_tiles)
    )
    partner_tiles = F.sequence(
        F.lit(0), F.when(is_minor, minor_tiles + main_tiles).otherwise(minor_tiles) - 1
    )
    paired = postings.select(
        "*", tile.alias("tile"), F.explode(partner_tiles).alias("partner")
    )
    return paired.withColumns(
        {
            "low_tile": F.least("tile", "partner"),
            "high_tile": F.greatest("tile", "partner"),
        }
    )
