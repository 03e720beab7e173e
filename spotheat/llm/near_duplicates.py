"""Grouping near-duplicate documents: fast similarity sketches, banding, and exact verification.

Documents that share a band are in one *bucket*. Its pairs are never listed, however large it is:

1. Equal sets are linked at once, and only the first of them goes on.
2. Every member is verified against one *pivot*, the member with the fullest buckets. That joins up a
   group of near copies with about one comparison per document.
3. What is left are buckets whose other members still lie in several components. Exact bounds on their rarest
   shingles rule out those that can have no further link, such as pages that share only a template.
4. The rest are cut into *tiles* of bounded size, and two tiles meet only if they can add a link between
   components. A meeting compares exactly and returns just a spanning forest. So no verified link is lost,
   and none is capped.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    dense_rank,
    desc,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log2,
    mode,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from spotheat.llm import arrays, corpus, sketching
from spotheat.llm.components import find_connected_components
from spotheat.llm.corpus import Columns, Scratch, with_join_hint
from spotheat.operators.scaling import with_position

_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, buckets array<long>"
_SHINGLE_SET_SCHEMA = "doc_id long, shingles array<long>"
_EDGE_SCHEMA = "node long, root long"
_SKETCH_BATCH_SIZE = 1 << 20
_MATMUL_BATCH_SIZE = 2048
_PAIRS_PER_SALT = 4096
# Smaller sets count as this large in a tile, which bounds the number of its documents.
_MIN_SIZE_CLASS = 9


@dataclass(frozen=True)
class Similarity:
    """Sets of ``shingle_words`` words are linked from a Jaccard similarity of ``percent``.

    There are enough bands of ``band_size`` bins that a pair right at the threshold shares none with a
    chance of about ``miss_rate``; the chance falls steeply for closer pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    band_size: int = 8
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.percent < 100:
            raise ValueError("The threshold must be between 0 and 100 percent.")

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_rate)
            / math.log1p(-((self.percent / 100) ** self.band_size))
        )

    def holds(self, common, size, other_size):
        """The exact test, for columns as well as arrays."""
        return 100 * common >= self.percent * (size + other_size - common)


def group_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), tile_shingles: int = 1 << 19
) -> DataFrame:
    """Link documents with similar shingle sets and name the components. Returns a row for each input row:

    ``doc_id``, ``n_shingles``
    ``component_id``  the smallest id that links lead to, the document's own included
    ``kept``          whether that is its own id

    Words are what ASCII white space separates, with A-Z lower-cased, from the whole text. Links are
    confirmed on the full sets of 64-bit shingle hashes. A text that is null or has no word links with
    nothing. Rows with the same id are one document with the links of all their texts. A row without an
    id takes no part: it is kept and has no component. Other columns are ignored, and an empty table gives
    an empty result.
    """
    texts = corpus.select_texts(docs)
    with Scratch.open(docs.sparkSession, "near-duplicates") as scratch:
        sketch = partial(_sketch_batch, similarity=similarity)
        sketched = scratch.table(
            corpus.map_texts(texts, sketch, _SKETCH_SCHEMA, _SKETCH_BATCH_SIZE)
        )
        equal_links, distinct_sets = _deduplicate_shingle_sets(sketched, scratch)
        members = _bucket_members(distinct_sets, scratch)

        involved = texts.join(
            scratch.lookup(members.select("doc_id").distinct()), "doc_id", "left_semi"
        )
        sets = scratch.table(
            corpus.map_texts(
                involved,
                partial(_shingle_batch, similarity=similarity),
                _SHINGLE_SET_SCHEMA,
            )
        )
        roots = find_connected_components(
            equal_links.union(_find_pivot_edges(members, sets, similarity)), scratch
        )

        unsettled = _find_unresolved_members(members, roots, scratch)
        hopeful = (
            unsettled
            if unsettled.isEmpty()
            else _apply_prefix_filter(unsettled, sets, similarity, scratch)
        )
        if not hopeful.isEmpty():
            tiled = _assign_tiles(hopeful, tile_shingles, scratch)
            roots = find_connected_components(
                roots.union(_find_tile_edges(tiled, sets, similarity)), scratch
            )
        named = _with_component(sketched.select("doc_id", "n_shingles"), roots)
        return corpus.stored(
            named.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
        )


def _sketch_batch(rows: pa.RecordBatch, similarity: Similarity) -> Columns:
    sets = sketching.shingle_sets(
        corpus.as_bytes(rows["text"]), similarity.shingle_words
    )
    keys = sketching.band_keys(
        sketching.compute_sketches(sets, similarity.bands * similarity.band_size),
        similarity.band_size,
    )
    return {
        "doc_id": rows["doc_id"],
        "n_shingles": [len(shingles) for shingles in sets],
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        "buckets": pa.FixedSizeListArray.from_arrays(
            keys.ravel().view(np.int64), similarity.bands
        ),
    }


def _shingle_batch(rows: pa.RecordBatch, similarity: Similarity) -> Columns:
    sets = sketching.shingle_sets(
        corpus.as_bytes(rows["text"]), similarity.shingle_words
    )
    bounds = arrays.sizes_to_bounds([len(shingles) for shingles in sets])
    return {
        "doc_id": rows["doc_id"],
        "shingles": pa.ListArray.from_arrays(
            bounds, np.concatenate(sets).view(np.int64)
        ),
    }


def _deduplicate_shingle_sets(
    sketched: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """The links from each set to its first holder, and the rows of those first holders."""
    linkable = sketched.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    holders = linkable.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("holders")
    )
    marked = linkable.join(
        scratch.lookup(holders.filter("holders > 1").drop("holders")), "digest", "left"
    )
    is_first = col("doc_id") == coalesce("first", "doc_id")
    return marked.filter(~is_first).select("doc_id", "first"), marked.filter(is_first)


def _bucket_members(sketched: DataFrame, scratch: Scratch) -> DataFrame:
    """The members of the buckets that have more than one, each with its bucket's ``pivot``."""
    entries = sketched.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    sizes = scratch.lookup(entries.groupBy("bucket").count().filter("count > 1"))
    company = F.sum("count").over(Window.partitionBy("doc_id"))
    members = scratch.table(
        entries.join(sizes, "bucket").withColumn("company", company).drop("count")
    )
    pivots = members.groupBy("bucket").agg(
        F.max(struct("company", "doc_id")).alias("pivot")
    )
    return members.join(scratch.lookup(pivots), "bucket").drop("company")


def _join_pivot_sets(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Each member's set beside that of each of its pivots. A pivot with much company is salted over many keys."""
    salts = ceil(col("pivot.company") / _PAIRS_PER_SALT).alias("salts")
    pairs = members.select("doc_id", col("pivot.doc_id").alias("other"), salts)
    partners = pairs.filter("doc_id != other").distinct().join(sets, "doc_id")
    pivots = pairs.filter("doc_id = other").distinct().join(sets, "doc_id")
    every_salt = explode(sequence(lit(0), col("salts") - 1)).alias("salt")
    dealt = pivots.select("other", every_salt, col("shingles").alias("other_shingles"))
    return partners.withColumn("salt", pmod(xxhash64("doc_id"), col("salts"))).join(
        dealt, ["other", "salt"]
    )


def _find_pivot_edges(
    members: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    common, size, other_size = (
        F.size(shingles).cast("long")
        for shingles in (
            array_intersect("shingles", "other_shingles"),
            "shingles",
            "other_shingles",
        )
    )
    return (
        _join_pivot_sets(members, sets)
        .filter(similarity.holds(common, size, other_size))
        .select("doc_id", "other")
    )


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(with_join_hint(roots.toDF("doc_id", "root")), "doc_id", "left")
    return joined.withColumn("component_id", coalesce("root", "doc_id")).drop("root")


def _find_unresolved_members(
    members: DataFrame, roots: DataFrame, scratch: Scratch
) -> DataFrame:
    """The members, pivots aside, of the buckets in which these lie in more than one component."""
    others = _with_component(members.filter("doc_id != pivot.doc_id"), roots)
    spread = others.groupBy("bucket").agg(
        (F.min("component_id") < F.max("component_id")).alias("is_mixed")
    )
    return scratch.table(
        others.join(
            scratch.lookup(spread.filter("is_mixed").select("bucket")),
            "bucket",
            "left_semi",
        )
    )


def _apply_prefix_filter(
    unsettled: DataFrame, sets: DataFrame, similarity: Similarity, scratch: Scratch
) -> DataFrame:
    """The documents that may still link to another component, by prefix and position (Xiao et al., 2008).

    With all sets in one order from rare to common, two have at most as many shingles in common as *remain* in
    either from the first that they share. For the smaller set that must suffice against a partner of its own
    size, which makes it an *anchor*; for the larger, against one that holds nothing else. So every link has a
    shingle that lies this early in both sets, and at least one end ``is_anchor``.

    Each has one row, which lists its unsettled ``buckets`` and names the best of their pivots as its ``home``.
    """
    documents = scratch.lookup(unsettled.select("doc_id", "component_id").distinct())
    described = xxhash64("shingles").alias("text"), F.size("shingles").cast(
        "long"
    ).alias("size")
    entries = (
        sets.join(documents, "doc_id")
        .select("*", *described)
        .withColumn("shingle", explode("shingles"))
    )
    holders = scratch.lookup(entries.groupBy("shingle").count().filter("count > 1"))

    from_commonest = Window.partitionBy("doc_id", "text").orderBy(
        desc("count"), "shingle"
    )
    shared = entries.drop("shingles").join(holders, "shingle")
    remain = col("remain").cast("long")
    size = col("size")
    early = scratch.table(
        shared.withColumn("remain", dense_rank().over(from_commonest))
        .filter(similarity.holds(remain, size, remain))
        .select(
            "doc_id",
            "component_id",
            "shingle",
            similarity.holds(remain, size, size).alias("is_anchor"),
        )
    )
    joins_components = bool_or("is_anchor") & (
        F.min("component_id") < F.max("component_id")
    )
    promising = (
        early.groupBy("shingle")
        .agg(joins_components.alias("joins"))
        .filter("joins")
        .select("shingle")
    )
    ends = early.join(scratch.lookup(promising), "shingle", "left_semi").groupBy(
        "doc_id"
    )
    memberships = unsettled.groupBy("doc_id", "component_id").agg(
        F.max("pivot")["doc_id"].alias("home"),
        F.max("n_shingles").alias("n_shingles"),
        collect_set("bucket").alias("buckets"),
    )
    anchors = scratch.lookup(ends.agg(bool_or("is_anchor").alias("is_anchor")))
    return scratch.table(memberships.join(anchors, "doc_id"))


def _assign_tiles(
    hopeful: DataFrame, tile_shingles: int, scratch: Scratch
) -> DataFrame:
    """Give each document one ``tile``. Tiles hold documents of like size near one pivot, sorted by component.

    Anchors have tiles of their own.
    """
    seats = hopeful.withColumn(
        "size_class", greatest(ceil(log2("n_shingles")), lit(_MIN_SIZE_CLASS))
    )
    alike = ["home", "size_class", "is_anchor"]
    seated = with_position(seats, ["component_id", "doc_id"], within=alike)
    number = floor((col("position") - 1) * F.pow(2, "size_class") / tile_shingles)
    bucket = explode("buckets").alias("bucket")
    tile = xxhash64(*alike, number).alias("tile")
    return scratch.table(
        seated.select("doc_id", bucket, "component_id", "is_anchor", tile)
    )


def _find_tile_pairs(tiled: DataFrame) -> DataFrame:
    """Each bucket's tiles that must meet: they hold different components there, and one of them holds anchors."""
    only_component = when(
        F.min("component_id") == F.max("component_id"), F.min("component_id")
    )
    shares = tiled.groupBy("bucket", "is_anchor", "tile").agg(
        only_component.alias("only")
    )
    # Tiles that hold nothing but a bucket's commonest component need not even be paired to be ruled out.
    commonest = mode("only", deterministic=True).over(Window.partitionBy("bucket"))
    outsiders = shares.withColumn("commonest", commonest).filter(
        "only IS NULL OR only != commonest"
    )
    sought = explode(when(col("is_anchor"), lit([True, False])).otherwise(lit([True])))
    partners = shares.toDF("bucket", "partner_is_anchor", "partner", "partner_only")
    paired = outsiders.withColumn("partner_is_anchor", sought).join(
        partners, ["bucket", "partner_is_anchor"]
    )
    return paired.filter(coalesce(col("only") != col("partner_only"), lit(True)))


def _find_tile_edges(
    tiled: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Send each document to the tiles that its own must meet in one of its buckets."""
    pairs = _find_tile_pairs(tiled)
    both_ways = pairs.select("bucket", "tile", "partner").union(
        pairs.select("bucket", "partner", "tile")
    )
    partners = both_ways.groupBy("bucket", "tile").agg(
        collect_set("partner").alias("partners")
    )
    visits = (
        tiled.join(partners, ["bucket", "tile"])
        .groupBy("doc_id", "component_id", "tile")
        .agg(array_distinct(flatten(collect_list("partners"))).alias("partners"))
        .join(sets, "doc_id")
        .select(
            "component_id", "shingles", "tile", explode("partners").alias("partner")
        )
        .withColumn(
            "meeting", xxhash64(least("tile", "partner"), greatest("tile", "partner"))
        )
    )
    table = corpus.make_table_builder(tiled.sparkSession, _EDGE_SCHEMA)
    return visits.groupBy("meeting").applyInArrow(
        lambda rows: table(_find_spanning_edges(rows, similarity)), _EDGE_SCHEMA
    )


def _find_spanning_edges(rows: pa.Table, similarity: Similarity) -> Columns:
    shingles = rows["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    common = _intersection_sizes(shingles.flatten().to_numpy().view(np.uint64), sizes)
    linked = similarity.holds(common, sizes[:, None], sizes)
    components = rows["component_id"].to_numpy()
    roots = components.copy()
    waiting = np.ones(len(sizes), bool)
    for seed in np.argsort(components):
        reached = np.array([seed])[waiting[[seed]]]
        while len(reached):
            roots[reached], waiting[reached] = components[seed], False
            reached = np.flatnonzero(linked[reached].any(axis=0) & waiting)
    return {"node": components[roots != components], "root": roots[roots != components]}


def _intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The intersection size of any two different sets, as a product over the elements that several sets have."""
    groups = arrays.HashGroups(elements)
    is_shared = groups.sizes > 1
    owners = np.repeat(np.arange(len(sizes)), sizes)[groups.order][
        np.repeat(is_shared, groups.sizes)
    ]
    holders = groups.sizes[is_shared]
    bounds = arrays.sizes_to_bounds(holders)
    common = np.zeros((len(sizes), len(sizes)), np.int64)
    for first in range(0, len(holders), _MATMUL_BATCH_SIZE):
        some = holders[first : first + _MATMUL_BATCH_SIZE]
        incidence = np.zeros((len(sizes), len(some)), np.float32)
        incidence[
            owners[bounds[first] : bounds[first + len(some)]],
            np.repeat(np.arange(len(some)), some),
        ] = 1
        np.add(common, incidence @ incidence.T, out=common, casting="unsafe")
    return common
