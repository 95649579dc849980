"""Exact Jaccard self-join on word shingles, and clustering of the resulting near-duplicates.

1. Count every shingle in the corpus and sort each set by ascending frequency. Similar sets must
   share a prefix token, so a set whose prefix tokens are all unique to it is pruned immediately.
2. Deduplicate identical sets, keeping a count of copies.
3. Assign each prefix token a leader: the smallest id among the sets with that token in their
   prefix. Each set is shuffled once per leader of its prefix; near-duplicates mostly share one.
4. In an oversized leader group, the sets close to the majority-vote centroid form a dense core
   and are provably pairwise similar. Links within a core need only that one comparison per set.
5. Compare all remaining pairs in a leader group in tiles of bounded size. A tile emits a link
   count and one spanning-forest edge per set, never the pairs themselves.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tillroll.llm.arrays import lengths_to_bounds
from tillroll.llm.blocks import Block, Entries, HashAggregation, TextBlocks
from tillroll.llm.columns import select_id_and_text
from tillroll.llm.components import connected_components
from tillroll.llm.set_index import similar_sets
from tillroll.llm.words import Words
from tillroll.operators.frames import aggregate, derive
from tillroll.operators.joins import (
    lookup_join,
    shuffle_partitions,
    materialize_for_stats,
)
from tillroll.scratch import materialize, materialize_with_shuffle_cleanup
from tillroll.sources.warehouse import quote_identifier

# Approximate size limits for a chunk. Each tile joins two chunks of a leader group.
SETS_PER_CHUNK = 256
TOKENS_PER_CHUNK = 500_000

# Collisions between short hash keys can inflate a count, but that only affects token order.
_FREQUENCY_AGG = HashAggregation("frequency", np.add, np.uint32)

_ORDERED_SETS_SCHEMA = "doc_id bigint, size bigint, digest binary, tokens array<bigint>"


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.75,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every document.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle counts
    as one shingle. Two documents are linked if their Jaccard similarity is at least ``threshold``.
    ``component_id`` is the smallest id in the document's connected component, including its own.
    Shingles are compared by their 64-bit hashes.

    Null texts and texts without words have no shingles or links; long texts are not truncated.
    Rows that share an id form one document with the union of their shingles. A row with a null id
    has no links and a null ``component_id``. An empty table returns no rows, and other columns
    are ignored.
    """
    least = Fraction(threshold).limit_denominator(10_000)
    if not 0 < least <= 1 or shingle_words < 1:
        raise ValueError("The threshold must lie in (0, 1], and a shingle needs a word")

    texts = select_id_and_text(docs, id_col, text_col)
    doc_sets = materialize_with_shuffle_cleanup(
        _build_ordered_sets(texts, shingle_words, least)
    )
    candidates = doc_sets.where("digest IS NOT NULL")
    sets = materialize(
        aggregate(
            candidates,
            ["digest", "size", "tokens"],
            set_id="min(doc_id)",
            copies="count(*)",
        )
    )
    links = materialize(_find_links(sets, least))
    components = connected_components(links.select("set_id", "root")).toDF(
        "set_id", "component"
    )
    clusters = (
        sets.select("digest", "set_id", "copies")
        .join(aggregate(links, ["set_id"], links="sum(links)"), "set_id", "left")
        .join(components, "set_id", "left")
    )
    clustered = lookup_join(
        candidates.drop("tokens"), clusters, ["digest"], spread_by=["doc_id"]
    )
    singletons = doc_sets.where("digest IS NULL").selectExpr(
        "doc_id", "size", "doc_id", "0L"
    )
    return clustered.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component, set_id) AS component_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
    ).union(singletons)


def drop_near_duplicates(
    docs: DataFrame, clusters: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Drop rows of ``docs`` whose cluster contains a smaller id, leaving the rest unchanged."""
    duplicates = clusters.where("doc_id > component_id").select("doc_id")
    return docs.join(
        duplicates, docs[quote_identifier(id_col)] == duplicates["doc_id"], "left_anti"
    )


def _build_ordered_sets(texts: DataFrame, width: int, least: Fraction) -> DataFrame:
    """Return each document's set size and, for candidates, its digest and shared tokens.

    A candidate could reach the similarity threshold ``least``. Tokens are sorted rarest first.
    """

    def order_sets(block: Block) -> pa.Table:
        hashes, bounds = _hash_shingles(block.texts, width)
        frequencies = block.totals(_FREQUENCY_AGG, Entries.occurrences(hashes))
        ids = block.doc_ids.to_pylist()
        doc_starts = [
            i for i, key in enumerate(ids) if not i or key is None or key != ids[i - 1]
        ]
        sizes, digests, token_lists = [], [], []
        for start, end in pairwise([*doc_starts, len(ids)]):
            doc_slice = slice(bounds[start], bounds[end])
            tokens, first_indices = np.unique(
                hashes[doc_slice].view(np.int64), return_index=True
            )
            counts = frequencies[doc_slice][first_indices]
            n_shared = int(np.count_nonzero(counts > 1))
            is_candidate = (
                ids[start] is not None and n_shared and n_shared >= least * len(tokens)
            )
            sizes.append(len(tokens))
            digests.append(xxhash.xxh3_128_digest(tokens) if is_candidate else None)
            token_lists.append(
                tokens[counts.argsort(stable=True)[-n_shared:]]
                if is_candidate
                else None
            )
        columns = {
            "doc_id": block.doc_ids.take(doc_starts),
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "tokens": pa.array(token_lists, pa.list_(pa.int64())),
        }
        return pa.table(columns)

    def count_shingles(block: Block) -> Entries:
        return Entries.occurrences(_hash_shingles(block.texts, width)[0])

    return (
        TextBlocks.of(texts)
        .with_tally(_FREQUENCY_AGG, count_shingles)
        .map(order_sets, _ORDERED_SETS_SCHEMA)
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes, including duplicates, and each text's offsets into them."""
    words = Words(pc.ascii_lower(texts))
    hashes = words.window_hashes(width)
    is_shingle = words.starts_window(width)
    for text_index in np.flatnonzero((words.counts > 0) & (words.counts < width)):
        start, end = words.bounds[text_index : text_index + 2]
        hashes[start], is_shingle[start] = (
            xxhash.xxh3_64_intdigest(words.hashes[start:end]),
            True,
        )
    return hashes[is_shingle], lengths_to_bounds(is_shingle)[words.bounds]


def _route_by_prefix(sets: DataFrame, least: Fraction) -> DataFrame:
    """Return one row per set and leader, with the prefix positions of that leader's tokens."""
    min_overlap = (
        f"(size * {least.numerator} + {least.denominator - 1}) DIV {least.denominator}"
    )
    prefixes = sets.selectExpr(
        "set_id",
        f"greatest(size(tokens), {TOKENS_PER_CHUNK // SETS_PER_CHUNK}) AS weight",
        f"slice(tokens, 1, int(size(tokens) + 1 - {min_overlap})) AS prefix",
    ).selectExpr("set_id", "weight", "posexplode(prefix) AS (position, token)")
    token_stats = aggregate(
        prefixes, ["token"], leader="min(set_id)", listed="count(*)"
    )
    leaders = token_stats.where("listed > 1").drop("listed")
    with_leaders = lookup_join(
        prefixes, leaders, ["token"], spread_by=["set_id"], how="inner"
    )
    return aggregate(
        with_leaders, ["set_id", "weight", "leader"], owned="collect_list(position)"
    )


def _find_links(sets: DataFrame, least: Fraction) -> DataFrame:
    """Return edges from ``set_id`` to a connected ``root``, each with a partial ``links`` count."""
    routes = materialize(_route_by_prefix(sets, least))
    groups = aggregate(routes, ["leader"], weight="sum(weight)")
    hot_leaders = materialize(
        groups.where(f"weight > {TOKENS_PER_CHUNK}").select("leader")
    )
    hot_routes = lookup_join(
        routes, hot_leaders, ["leader"], spread_by=["set_id"], how="left_semi"
    )
    cores = materialize(_find_dense_cores(sets, hot_routes, least))

    core_stats = aggregate(cores, ["core"], root="min(set_id)", members="sum(copies)")
    core_links = lookup_join(cores, core_stats, ["core"], spread_by=["set_id"])
    chunked = _assign_chunks(routes, hot_routes, cores.drop("copies"))
    return _join_tiles(sets, chunked, least).union(
        core_links.selectExpr("set_id", "root", "members - copies")
    )


def _find_dense_cores(
    sets: DataFrame, hot_routes: DataFrame, least: Fraction
) -> DataFrame:
    """Return ``set_id``, ``copies`` and ``core`` for sets near their oversized group's centroid.

    The intersection of two sets contains every centroid token except those that either lacks, and
    their union exceeds the centroid only by the tokens that either adds. They are therefore
    similar if each deviates by at most half of the slack that the threshold allows.
    """
    assignments = materialize_for_stats(
        aggregate(hot_routes, ["set_id"], core="min(leader)")
    )
    members = materialize(sets.drop("digest").join(assignments, "set_id"))
    member_tokens = members.selectExpr("core", "explode(tokens) AS token")
    votes = aggregate(member_tokens, ["core", "token"], votes="count(*)")
    group_sizes = aggregate(members, ["core"], voters="count(*)")
    token_stats = lookup_join(
        votes, group_sizes, ["core"], spread_by=["token"], key_source=members
    )
    centroids = aggregate(
        token_stats.where("2 * votes > voters"), ["core"], centre="collect_list(token)"
    )

    with_centroids = lookup_join(
        members, materialize(centroids), ["core"], spread_by=["set_id"]
    )
    with_overlap = derive(
        with_centroids, common="bigint(size(array_intersect(tokens, centre)))"
    )
    deviation = f"{least.denominator} * (size(centre) - common) + {least.numerator} * (size - common)"
    slack = f"{least.denominator - least.numerator}L * size(centre)"
    return with_overlap.where(f"2 * ({deviation}) <= {slack}").select(
        "set_id", "copies", "core"
    )


def _assign_chunks(
    routes: DataFrame, hot_routes: DataFrame, cores: DataFrame
) -> DataFrame:
    """Assign each route a ``chunk`` and ``partners``, the number of chunks to compare it with.

    A leader's largest core gets the last chunks exclusively, so they need not be compared with
    each other.
    """
    weights = aggregate(
        hot_routes.join(cores, "set_id", "left"), ["leader", "core"], n="sum(weight)"
    )
    core_weight = "coalesce(max(n) FILTER (WHERE core IS NOT NULL), 0)"
    layouts = aggregate(
        weights,
        ["leader"],
        main_core="max(struct(n, core)) FILTER (WHERE core IS NOT NULL)",
        loose_chunks=f"ceil((sum(n) - {core_weight}) / {TOKENS_PER_CHUNK})",
        core_chunks=f"ceil({core_weight} / {TOKENS_PER_CHUNK})",
    )
    with_layouts = lookup_join(
        routes, materialize(layouts), ["leader"], spread_by=["set_id"]
    )
    with_cores = with_layouts.fillna({"loose_chunks": 1, "core_chunks": 0}).join(
        cores, "set_id", "left"
    )
    return derive(
        with_cores, in_main="core = main_core.core", lot="xxhash64(set_id)"
    ).selectExpr(
        "set_id",
        "leader",
        "owned",
        "core",
        "IF(in_main, loose_chunks + pmod(lot, core_chunks), pmod(lot, loose_chunks)) AS chunk",
        "loose_chunks + IF(in_main, 0, core_chunks) AS partners",
    )


def _join_tiles(sets: DataFrame, chunked: DataFrame, least: Fraction) -> DataFrame:
    with_tokens = chunked.where("partners > 0").join(sets.drop("digest"), "set_id")
    tiled = derive(with_tokens, partner="explode(sequence(0L, partners - 1))")
    tiled = derive(tiled, low="least(chunk, partner)", high="greatest(chunk, partner)")
    tile_key = ["leader", "low", "high"]
    # Tiles are compute-heavy for their size, so fix the partition count to prevent coalescing.
    partitioned = tiled.drop("partners", "partner").repartition(
        shuffle_partitions(sets), *tile_key
    )
    return partitioned.groupBy(*tile_key).applyInArrow(
        lambda tile: _find_tile_links(tile, least),
        "set_id bigint, root bigint, links bigint",
    )


def _find_tile_links(tile: pa.Table, least: Fraction) -> pa.Table:
    tile = tile.sort_by([("size", "ascending"), ("set_id", "ascending")])
    set_ids, sizes, copies = (
        tile[name].to_numpy() for name in ("set_id", "size", "copies")
    )
    tokens = pc.list_flatten(tile["tokens"]).to_numpy()
    bounds = lengths_to_bounds(pc.list_value_length(tile["tokens"]).to_numpy())
    is_single_chunk = tile["low"][0] == tile["high"][0]
    cores = (
        pc.index_in(tile["core"], tile["core"].drop_null().unique())
        .fill_null(-1)
        .to_numpy()
    )
    cores = np.where(cores < 0, ~np.arange(len(tile)), cores)
    join_sides = np.column_stack(
        [cores, set_ids if is_single_chunk else tile["chunk"].to_numpy()]
    )

    roots = set_ids.copy()
    links = np.zeros_like(copies)
    owned_positions = tile["owned"].to_numpy()
    for probe, matches in similar_sets(
        sizes, tokens, bounds, owned_positions, join_sides, least
    ):
        links[probe] += copies[matches].sum()
        links[matches] += copies[probe]
        merged_roots = np.union1d(roots[matches], roots[probe])
        roots[np.isin(roots, merged_roots)] = merged_roots[0]
    return pa.table({"set_id": set_ids, "root": roots, "links": links}).filter(
        links > 0
    )
