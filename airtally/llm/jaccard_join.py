"""Exact Jaccard self-join on word shingles, using a pigeonhole filter over parity sketches.

Similar sets differ in at most k shingles, and so in at most k blocks of their sketches (see
`parity_sketch`). The join key hashes a block's value, band and position. The pipeline has no false
negatives:

1. Prune sketches with more than k unshared keys, as they cannot match. This removes most sketches.
2. Apply a prefix filter: keep each sketch's k + 1 rarest keys, since similar sketches share one.
3. Partition sketches that share keys into cells of bounded size. A tile is a few cells handled by
   one task, which filters pairs by Hamming distance and verifies the rest on the exact shingles.
4. Find components in two passes. The first compares the cells of each anchor group along a tree,
   which connects even a huge cluster of near-duplicates in linear time. The second compares all
   cells that still share a key across two components.

Document pairs are never materialized. Cost is quadratic only for groups of texts that fall just
below the threshold and stay unconnected, which any exact algorithm must compare. Counting each
text's near-duplicates cannot skip pairs within a component, so it is a separate function.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_union,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    mode,
    pmod,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from airtally.llm.corpus import (
    Materializer,
    nest_documents,
    deduplicate_texts,
    materialize_to_storage,
    select_texts,
    working_tables,
)
from airtally.llm.expressions import WORD_PATTERN, content_digest
from airtally.llm.parity_sketch import (
    SKETCH_SCHEMA,
    JaccardSimilarity,
    add_sketches,
    count_tile_neighbors,
    find_tile_links,
)
from airtally.operators.components import connected_components
from airtally.operators.joins import broadcast_if_small, lookup_join

MAX_TEXTS_PER_CELL = 512
_MAX_SHINGLES_PER_CELL = 2**17
_SKETCH_ID_COLUMNS = ["text_id", "band"]


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    max_texts_per_cell: int = MAX_TEXTS_PER_CELL,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles` and `component_id` per input row.

    `component_id` is the smallest id in the row's connected component, which may be its own. Words
    are runs of characters other than space, tab and line breaks, with A to Z lowercased. A text
    with fewer words than a shingle has one shingle; a null text or one without words has no
    shingles or links. Texts are never truncated. Rows with duplicate ids are clustered by their own
    texts. Null ids are skipped when labelling, so `component_id` is null only if all ids in the
    component are null. Other columns are ignored, and empty input returns no rows.

    `max_texts_per_cell` bounds the work per task and does not affect the result.
    """
    clusters = _cluster_distinct_texts(docs, similarity, max_texts_per_cell)
    component_id = when(isnull("first"), col("doc_id")).otherwise(col("first.doc_id"))
    return lookup_join(_compute_digests(docs), clusters, ["digest"], "left").select(
        "doc_id",
        zeroifnull("n_shingles").alias("n_shingles"),
        component_id.alias("component_id"),
    )


def keep_one_per_group(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Deduplicate to one row per `cluster_near_duplicates` cluster, keeping the smallest id.

    All columns are preserved. Ties go to the text with the smaller SHA-256. Rows without words are
    always kept.
    """
    representatives = _cluster_distinct_texts(
        docs, similarity, MAX_TEXTS_PER_CELL
    ).select("digest", "first")
    hashed_docs = nest_documents(docs).select(
        "doc", content_digest(col("text")).alias("digest")
    )
    has_word = col("doc.text").rlike(WORD_PATTERN)

    sort_key = struct(isnull("doc.doc_id"), "doc.doc_id")
    distinct_docs = (
        hashed_docs.filter(has_word)
        .groupBy("digest")
        .agg(min_by("doc", sort_key).alias("doc"))
    )
    deduplicated = distinct_docs.join(
        representatives.filter("digest = first.digest"), "digest", "left_semi"
    )
    blank_docs = hashed_docs.filter(~has_word.eqNullSafe(True))
    return deduplicated.unionByName(blank_docs).select("doc.*")


def count_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    max_texts_per_cell: int = MAX_TEXTS_PER_CELL,
) -> DataFrame:
    """Return `doc_id` and `n_links`, the number of other similar rows, for each input row.

    Exact duplicates and repeated rows are counted but compared only once. Distinct texts that are
    all near-duplicates of each other take quadratic time, spread over tasks of bounded size. Null
    texts and texts without words have no links, and texts are never truncated. Null and duplicate
    ids are passed through, other columns are ignored, and empty input returns no rows.
    """
    doc_digests = _compute_digests(docs)
    capacity = _cell_capacity(max_texts_per_cell)
    with working_tables() as materialize:
        texts = deduplicate_texts(docs, materialize)
        sketch_stats, sketches, prefixes = _generate_candidates(
            texts, similarity, materialize
        )
        nonblank_texts = texts.select("text_id", "digest").join(
            sketch_stats, "text_id", "left_semi"
        )
        digest_counts = doc_digests.groupBy("digest").agg(count("*").alias("copies"))
        copy_counts = materialize(
            nonblank_texts.join(digest_counts, "digest"), "text-copies"
        )

        weighted_prefixes = prefixes.join(copy_counts.drop("digest"), "text_id")
        members = materialize(
            _assign_cells(weighted_prefixes, col("anchor"), capacity), "sketch-cells"
        )
        neighbor_counts = _count_neighbors(members, sketches, similarity, capacity)
        n_links = (col("copies") - 1 + zeroifnull("partners")).alias("n_links")
        link_counts = copy_counts.join(neighbor_counts, "text_id", "left").select(
            "digest", n_links
        )
        doc_link_counts = lookup_join(
            doc_digests,
            materialize_to_storage(link_counts, "link-counts"),
            ["digest"],
            "left",
        )
    return doc_link_counts.select("doc_id", zeroifnull("n_links").alias("n_links"))


def _compute_digests(docs: DataFrame) -> DataFrame:
    return select_texts(docs).select(
        "doc_id", content_digest(col("text")).alias("digest")
    )


def _cluster_distinct_texts(
    docs: DataFrame, similarity: JaccardSimilarity, max_texts_per_cell: int
) -> DataFrame:
    """Return `digest`, `n_shingles` and the representative `first` per distinct non-blank text."""
    with working_tables() as materialize:
        texts = deduplicate_texts(docs, materialize)
        sketch_stats, sketches, prefixes = _generate_candidates(
            texts, similarity, materialize
        )
        components = _find_components(
            prefixes, sketches, similarity, _cell_capacity(max_texts_per_cell)
        )
        return materialize_to_storage(
            _with_representatives(texts, sketch_stats, components), "text-groups"
        )


def _generate_candidates(
    texts: DataFrame, similarity: JaccardSimilarity, materialize: Materializer
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return statistics for all sketches, the candidate sketches, and their prefix join keys."""
    sketch_stats = materialize(
        _count_unshared_keys(texts, similarity), "sketch-tallies"
    )
    candidates = sketch_stats.filter(col("n_own_keys") <= _max_difference(similarity))
    sketches = materialize(
        _recompute_sketches(texts, candidates, similarity), "crowded-sketches"
    )
    return (
        sketch_stats,
        sketches,
        materialize(_select_prefix_keys(sketches, similarity), "sketch-prefixes"),
    )


def _with_representatives(
    texts: DataFrame, sketch_stats: DataFrame, components: DataFrame
) -> DataFrame:
    members = (
        sketch_stats.groupBy("text_id")
        .agg(F.max("n_shingles").alias("n_shingles"))
        .join(texts.select("text_id", "doc_id", "digest"), "text_id")
        .join(components, "text_id", "left")
        .withColumn("component", coalesce("component", "text_id"))
    )
    representative = F.min(
        struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest")
    )
    representatives = members.groupBy("component").agg(representative.alias("first"))
    return lookup_join(members, representatives, ["component"]).select(
        "digest", "n_shingles", "first"
    )


def _max_difference(similarity: JaccardSimilarity) -> Column:
    return similarity.max_difference(col("n_shingles"), col("band"))


def _build_join_keys(sketches: DataFrame, blocks: Column) -> DataFrame:
    exploded = sketches.select(
        *_SKETCH_ID_COLUMNS, "n_shingles", posexplode(blocks).alias("at", "block")
    )
    return exploded.select(
        *_SKETCH_ID_COLUMNS, "n_shingles", xxhash64("band", "at", "block").alias("key")
    )


def _count_unshared_keys(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return each sketch's `n_shingles` and the number of keys unique to that sketch."""
    sketches = texts.select("text_id", "text").mapInArrow(
        partial(add_sketches, similarity, ["text_id"]), f"text_id long, {SKETCH_SCHEMA}"
    )
    group_columns = [*_SKETCH_ID_COLUMNS, "n_shingles"]
    # Append the text id as a sentinel block so sketches with no unique keys stay in the result.
    return (
        _build_join_keys(sketches, array_append("sketch", col("text_id")))
        .groupBy("key")
        .agg(
            count("*").alias("holders"),
            *(F.min(name).alias(name) for name in group_columns),
        )
        .filter("holders = 1")
        .groupBy(*group_columns)
        .agg((count("*") - 1).alias("n_own_keys"))
    )


def _recompute_sketches(
    texts: DataFrame, candidates: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Recompute the candidates' sketches, which is cheaper than materializing every sketch."""
    bands = broadcast_if_small(
        candidates.select("text_id", col("band").alias("wanted_band"))
    )
    candidate_texts = texts.select("text_id", "text").join(bands, "text_id")
    sketches = candidate_texts.mapInArrow(
        partial(add_sketches, similarity, candidate_texts.columns),
        f"text_id long, text string, wanted_band int, {SKETCH_SCHEMA}",
    )
    return sketches.filter("band = wanted_band").drop("wanted_band")


def _select_prefix_keys(
    sketches: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the shared `keys` among each sketch's k + 1 rarest, along with its `anchor`.

    The anchor is the smallest text id with one of those keys. Similar sketches tend to have the
    same anchor, so it serves as a grouping key.
    """
    keys = _build_join_keys(sketches, col("sketch"))
    key_counts = keys.groupBy("key").agg(
        count("*").alias("holders"), F.min("text_id").alias("anchor")
    )
    keys_by_frequency = sort_array(collect_list(struct("holders", "key", "anchor")))
    prefix = F.slice("ranked", 1, (_max_difference(similarity) + 1).cast("int"))
    return (
        lookup_join(keys, key_counts, ["key"])
        .groupBy(*_SKETCH_ID_COLUMNS, "n_shingles")
        .agg(keys_by_frequency.alias("ranked"))
        .withColumn("shared", F.filter(prefix, lambda entry: entry["holders"] > 1))
        .filter(size("shared") > 0)
        .selectExpr(
            *_SKETCH_ID_COLUMNS,
            "shared.key AS keys",
            "array_min(shared.anchor) AS anchor",
        )
    )


def _find_components(
    prefixes: DataFrame,
    sketches: DataFrame,
    similarity: JaccardSimilarity,
    capacity: Column,
) -> DataFrame:
    """Return `text_id` and its connected `component` for every candidate text."""
    members = _assign_cells(
        prefixes.withColumn("component", col("text_id")), col("anchor"), capacity
    )
    links = _find_links(members, _build_tree_tiles(members), sketches, similarity)
    members = materialize_to_storage(
        _merge_components(members, links), "sketch-components"
    )

    unresolved = materialize_to_storage(
        _reassign_unresolved_sketches(members, capacity), "unsettled-sketches"
    )
    if not unresolved.isEmpty():
        links = _find_links(
            unresolved,
            _build_shared_key_tiles(unresolved, capacity),
            sketches,
            similarity,
        )
        members = _merge_components(members, links)
    return members.select("text_id", "component").distinct()


def _cell_capacity(max_texts_per_cell: int) -> Column:
    """Return the number of texts per cell for a band; bands of longer texts get fewer."""
    text_limit = floor(_MAX_SHINGLES_PER_CELL / F.pow(lit(2), "band"))
    return least(lit(max_texts_per_cell), greatest(lit(2), text_limit))


def _assign_cells(members: DataFrame, group_key: Column, capacity: Column) -> DataFrame:
    """Hash-partition each group within a band into cells sized by `capacity`, adding `cell`."""
    grouped = members.withColumn("group", group_key)
    group_sizes = grouped.groupBy("band", "group").agg(count("*").alias("group_size"))
    n_cells = ceil(col("group_size") / capacity)
    cell_size = ceil(col("group_size") / n_cells).alias("size")
    cell = struct(
        "band", cell_size, "group", pmod(xxhash64("text_id"), n_cells).alias("part")
    )
    assigned = lookup_join(grouped, group_sizes, ["band", "group"]).withColumn(
        "cell", cell
    )
    return assigned.drop("group", "group_size")


def _build_tree_tiles(members: DataFrame) -> DataFrame:
    """Pair each cell with its parent in a binary tree over its group; the root gets its own tile."""
    cell = col("cell")
    parent = cell.withField("part", shiftright(cell["part"], 1))
    return members.select(array_distinct(array(parent, cell)).alias("tile")).distinct()


def _reassign_unresolved_sketches(members: DataFrame, capacity: Column) -> DataFrame:
    """Assign new cells to sketches with keys that span multiple components and multiple cells.

    A component large enough to fill a cell gets dedicated cells, with its id in `clan`. Those cells
    need not be compared with each other. Other sketches are grouped by the minimum anchor of their
    keys.
    """
    postings = members.select("*", explode("keys").alias("key")).drop("keys")
    spans_multiple = [
        F.min(column) != F.max(column) for column in ("component", xxhash64("cell"))
    ]
    keys = postings.groupBy("key").agg(
        (spans_multiple[0] & spans_multiple[1]).alias("unsettled"),
        F.min("anchor").alias("anchor"),
    )
    unresolved = (
        lookup_join(postings.drop("anchor"), keys.filter("unsettled"), ["key"])
        .groupBy(*_SKETCH_ID_COLUMNS, "component")
        .agg(collect_list("key").alias("keys"), F.min("anchor").alias("anchor"))
    )
    component_sizes = unresolved.groupBy("band", "component").count()
    tagged = lookup_join(unresolved, component_sizes, ["band", "component"]).withColumn(
        "clan", when(col("count") >= capacity, col("component"))
    )
    # Text ids are non-negative, so the bitwise complement of `clan` cannot collide with an anchor.
    return _assign_cells(tagged, coalesce(bitwise_not("clan"), "anchor"), capacity)


def _build_shared_key_tiles(members: DataFrame, capacity: Column) -> DataFrame:
    """Build tiles covering every pair of cells that share a join key but not a `clan`."""
    tile = array_union("visitors", array("host"))
    return _pair_cells(members, capacity).select(tile.alias("tile"))


def _pair_cells(members: DataFrame, capacity: Column) -> DataFrame:
    """Return the distinct pairs of cells that share a join key but not a `clan`.

    The larger cell of each pair is the `host`. The smaller cells paired with it are batched into
    `visitors` arrays by cumulative size.
    """
    postings = members.select(explode("keys").alias("key"), "cell", "clan").distinct()
    # Exclude each key's most frequent `clan` from one side of the self-join to avoid pairing its cells.
    dominant_components = postings.groupBy("key").agg(
        mode("clan", deterministic=True).alias("largest")
    )
    left_postings = lookup_join(postings, dominant_components, ["key"]).filter(
        "(clan = largest) IS NOT TRUE"
    )
    right_postings = postings.toDF("key", "other_cell", "other_clan")
    pairs = left_postings.join(right_postings, "key").filter(
        "(clan = other_clan) IS NOT TRUE"
    )
    distinct_pairs = pairs.select(
        "cell.band",
        greatest("cell", "other_cell").alias("host"),
        least("cell", "other_cell").alias("visitor"),
    ).distinct()
    cumulative_size = F.sum("visitor.size").over(
        Window.partitionBy("host").orderBy("visitor")
    )
    batches = distinct_pairs.withColumn(
        "party", floor(cumulative_size / capacity)
    ).groupBy("host", "party")
    return batches.agg(sort_array(collect_list("visitor")).alias("visitors")).drop(
        "party"
    )


def _find_links(
    members: DataFrame,
    tiles: DataFrame,
    sketches: DataFrame,
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Group sketches and texts by tile, and materialize the links found in each tile."""

    def process_tile(tile: pa.Table) -> pa.Table:
        return find_tile_links(similarity, tile)

    tile_id = content_digest(to_json("tile")).alias("tile")
    tile_cells = tiles.select(tile_id, explode("tile").alias("cell"))
    tile_members = (
        members.select(*_SKETCH_ID_COLUMNS, "component", "cell")
        .join(tile_cells, "cell")
        .drop("cell")
    )
    links = (
        tile_members.join(sketches, _SKETCH_ID_COLUMNS)
        .groupBy("tile")
        .applyInArrow(process_tile, "src long, dst long")
    )
    return materialize_to_storage(links, "similar-links")


def _count_neighbors(
    members: DataFrame,
    sketches: DataFrame,
    similarity: JaccardSimilarity,
    capacity: Column,
) -> DataFrame:
    """Count rows with a similar but different text per `text_id` as `partners`, omitting zeros."""

    def process_tile(tile: pa.Table) -> pa.Table:
        return count_tile_neighbors(similarity, tile)

    cell_pairs = _pair_cells(
        members.withColumn("clan", lit(None).cast("long")), capacity
    )
    tiles = cell_pairs.withColumn(
        "tile", content_digest(to_json(struct("host", "visitors")))
    )
    host_cells = tiles.select(
        "tile", col("host").alias("cell"), lit(True).alias("is_host")
    )
    tile_cells = host_cells.union(tiles.select("tile", explode("visitors"), lit(False)))
    tile_members = (
        members.select(*_SKETCH_ID_COLUMNS, "copies", "cell")
        .join(tile_cells, "cell")
        .drop("cell")
    )
    return (
        tile_members.join(sketches, _SKETCH_ID_COLUMNS)
        .groupBy("tile")
        .applyInArrow(process_tile, "text_id long, partners long")
        .groupBy("text_id")
        .agg(F.sum("partners").alias("partners"))
    )


def _merge_components(members: DataFrame, links: DataFrame) -> DataFrame:
    if links.isEmpty():
        return members
    component_mapping = (
        connected_components(links)
        .select("node", "component")
        .toDF("component", "merged")
    )
    joined = lookup_join(members, component_mapping, ["component"], "left")
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )
