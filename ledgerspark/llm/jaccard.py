"""Exact Jaccard similarity join on word shingles, using size-banded tiles.

1. Identical texts are deduplicated into one node.
2. Prefix filter: a node's *keys* are the rarest quarter of its shingles, so linked nodes must share a key (Bayardo,
   Ma and Srikant, 2007). Positional filter: the later that key appears, the smaller the other node must be (Xiao,
   Wang, Lin and Yu, 2008). Most nodes share no key with a node of compatible size and are pruned.
3. The remaining nodes are grouped by their most frequent key and split by size band into blocks of bounded size.
4. A *tile* is a pair of blocks from the same or adjacent bands, restricted to nodes that share a key across them.
   It is first filtered on bitmap signatures alone, whose bit counts give an upper bound on each overlap (Sandes,
   Teodoro and Melo, 2020). Remaining candidates are joined to their texts and intersected as sorted shingle arrays.
5. Each tile emits a leader per node instead of pairs, and connected components merges the groups across tiles.

A large cluster of near duplicates (``crowd``) would need a quadratic number of tiles. Such clusters are therefore
first connected using two tiles per node, then compared only with nodes outside the cluster. The result stays
exact, since a link within an already connected cluster changes no group.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import exprs
from ledgerspark.llm.groups import (
    TILE_RESULT_SCHEMA,
    TileLinks,
    merge_tile_components,
    assign_components,
)
from ledgerspark.llm.shingles import Similarity, signature
from ledgerspark.llm.stages import text_digest, row_struct, workspace
from ledgerspark.llm.tasks import map_text_chunks, text_chunks
from ledgerspark.llm.words import lengths_to_offsets, positions_in
from ledgerspark.operators.skew import LookupJoin, join_lookup, join_shuffled
from ledgerspark.runtime import run_concurrently
from ledgerspark.staging import materialize, materialize_and_count

BLOCK_NODES = 128

_BLOCK_SHINGLES = 1_000_000
_RANKED_SHINGLES = 500_000
_CHUNKS_PER_COUNT = 20
_TILES_PER_BATCH = 256
_TILE_MEMBER_SCHEMA = "low_block bigint, high_block bigint, block bigint, node bigint"
_TILE_MEMBER_COLUMNS = ("low_block", "high_block", "block", "node")

_Batches = Iterator[pa.RecordBatch]
_Columns = dict[str, np.ndarray]


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    count_links: bool = False,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    The full ``text`` is tokenized on ASCII whitespace, with A to Z lowercased. Texts that are null or have no
    words are never linked. Duplicate rows each get a result. Rows with a null id are linked like any other, and
    have a null ``component_id`` only if every id in their group is null. Other columns are ignored.

    ``count_links`` adds ``n_links``, the number of other rows linked directly. This requires comparing all pairs
    of near duplicates, though still in bounded tiles. ``block_nodes`` does not affect the result.
    """
    with workspace(docs.sparkSession) as persist_result:
        nodes = persist_result(
            _cluster_texts(docs, similarity, count_links, block_nodes)
        )
    return join_shuffled(
        docs.select("doc_id", text_digest()), nodes, ["digest"]
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "IF(n_shingles > 0, component_id, doc_id) AS component_id",
        *["IF(n_shingles > 0, n_links, 0) AS n_links"] * count_links,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the row with the smallest ``doc_id``, unchanged, from each of the :func:`near_duplicate_groups`.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    with workspace(docs.sparkSession) as persist_result:
        representatives = persist_result(
            _cluster_texts(docs, similarity, False, BLOCK_NODES)
            .where("is_first")
            .selectExpr("struct(digest, first_id AS doc_id) AS identity", "is_first")
        )
    return (
        docs.select(row_struct(), F.struct(text_digest(), "doc_id").alias("identity"))
        .dropDuplicates(["identity"])
        .join(representatives, "identity", "left")
        .where(r"is_first OR coalesce(row.text, '') NOT RLIKE r'[^\x20\x09-\x0D]'")
        .select("row.*")
    )


def _cluster_texts(
    docs: DataFrame, similarity: Similarity, count_links: bool, block_nodes: int
) -> DataFrame:
    texts = materialize(
        docs.groupBy(*exprs("coalesce(text, '') AS text"))
        .agg(*exprs("min(doc_id) AS first_id", "count(1) AS copies"))
        .select("*", text_digest(), F.monotonically_increasing_id().alias("node"))
    )
    nodes = materialize(_with_keys(texts, similarity))
    keys = _shared_keys(nodes, similarity)
    blocking_keys = keys.groupBy("node", "n_shingles").agg(
        *exprs("max(struct(holders, key)).key AS home")
    )
    members = materialize(nodes.select("node", "signature").join(blocking_keys, "node"))

    def filter_candidates(tiles: DataFrame) -> tuple[DataFrame, int]:
        return materialize_and_count(
            _map_tiles(tiles, partial(_screen_tiles, similarity), _TILE_MEMBER_SCHEMA)
        )

    def verify_candidates(tiles: DataFrame) -> DataFrame:
        candidate_texts = join_lookup(
            texts, tiles.select("node").distinct(), ["node"], "left_semi"
        )
        with_texts = join_shuffled(
            tiles, candidate_texts.select("node", "copies", "text"), ["node"], "inner"
        )
        return _map_tiles(
            with_texts,
            partial(_compare_tiles, similarity, count_links),
            TILE_RESULT_SCHEMA,
        )

    assignments = members.selectExpr(
        "node", "n_shingles", "home", "CAST(NULL AS bigint) AS crowd"
    )
    tile_results = []
    skewed_members, n_skewed = (
        (None, 0)
        if count_links
        else filter_candidates(_tile_oversized_groups(members, block_nodes))
    )
    if n_skewed:
        # Small clusters keep their blocking key, or a key shared by many of them would fan out to too many blocks.
        tile_results.append(
            materialize(
                verify_candidates(skewed_members).where(
                    f"together >= {block_nodes // 8}"
                )
            )
        )
        assignments = assignments.drop("crowd").join(
            merge_tile_components(tile_results[0]).withColumnRenamed(
                "component", "crowd"
            ),
            "node",
            "left",
        )
    tiles, _ = filter_candidates(
        join_shuffled(
            _banded_tiles(assignments, keys, similarity, block_nodes),
            members,
            ["node"],
            "inner",
        )
    )
    tile_results.append(materialize(verify_candidates(tiles)))
    return assign_components(
        nodes.drop("keys", "signature"), reduce(DataFrame.unionByName, tile_results)
    )


def _with_keys(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Replace each text with ``n_shingles``, its ``signature`` and its prefix ``keys``, ordered by rarity then hash."""
    broadcast_ranks = texts.sparkSession.sparkContext.broadcast(
        _common_shingles(texts, similarity)
    )

    def extract_features(chunk: pa.Array) -> pa.Array:
        common, ranks = broadcast_ranks.value
        shingle_sets = similarity.sets(chunk)
        keys = [
            shingles[
                np.argsort(ranks[positions_in(common, shingles)], stable=True)[
                    : similarity.n_keys(len(shingles))
                ]
            ]
            for shingles in shingle_sets
        ]
        key_lists = pa.ListArray.from_arrays(
            lengths_to_offsets([*map(len, keys)]), np.concatenate(keys).view(np.int64)
        )
        columns = [
            pa.array(map(len, shingle_sets)),
            pa.array(map(signature, shingle_sets)),
            key_lists,
        ]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "signature", "keys"])

    features = map_text_chunks(
        extract_features, "n_shingles bigint, signature binary, keys array<bigint>"
    ).alias("chosen")
    return texts.select("*", features).select(
        "node", "digest", "first_id", "copies", "chosen.*"
    )


def _common_shingles(
    texts: DataFrame, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles repeated most often within corpus chunks, sorted, and their ranks with a trailing 0.

    The list is capped in size and only keeps boilerplate out of the keys. The join is exact with any list.
    """

    def count_repeats(batches: _Batches) -> _Batches:
        shingle_chunks = (
            np.concatenate(similarity.sets(chunk))
            for batch in batches
            for chunk in text_chunks(batch["text"])
        )
        for chunk_group in batched(shingle_chunks, _CHUNKS_PER_COUNT):
            shingles, counts = np.unique(
                np.concatenate(chunk_group).view(np.int64), return_counts=True
            )
            yield pa.record_batch(
                {"shingle": shingles[counts > 1], "repeats": counts[counts > 1] - 1}
            )

    top_shingles = (
        texts.select("text")
        .mapInArrow(count_repeats, "shingle bigint, repeats bigint")
        .groupBy("shingle")
        .agg(*exprs("sum(repeats) AS repeats"))
        .where("repeats > 1")
        .orderBy(F.desc("repeats"), "shingle")
        .limit(_RANKED_SHINGLES)
        .toArrow()
    )
    shingles = top_shingles["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], np.append(
        np.log2(top_shingles["repeats"].to_numpy()[order]), 0
    ).astype(np.uint8)


def _shared_keys(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each node's candidate join keys, with their frequency (``holders``) and max match size (``reach``)."""
    keys = nodes.selectExpr(
        "node", "n_shingles", "posexplode(keys) AS (place, key)"
    ).selectExpr("node", "key", "n_shingles", f"{similarity.reach} AS reach")
    # The smaller node in a linked pair must have a max match size of at least its own size.
    key_stats = keys.groupBy("key").agg(
        *exprs("count(1) AS holders", "any(reach >= n_shingles) AS is_early")
    )
    shared_keys = materialize(
        key_stats.where("holders > 1 AND is_early").drop("is_early")
    )
    return materialize(join_shuffled(keys, shared_keys, ["key"], "inner"))


def _with_block_count(
    members: DataFrame, group_col: str, block_nodes: int
) -> DataFrame:
    """Add ``parts``, the number of blocks needed for each value of ``group_col``."""
    count_expr = f"ceil(greatest(count(1) / {block_nodes}, sum(n_shingles) / {_BLOCK_SHINGLES})) AS parts"
    return join_shuffled(
        members,
        materialize(members.groupBy(group_col).agg(*exprs(count_expr))),
        [group_col],
        "inner",
    )


def _tile_oversized_groups(members: DataFrame, block_nodes: int) -> DataFrame:
    """Hash groups larger than a block into tiles with two salts, so overlapping tiles connect their near duplicates."""
    return (
        _with_block_count(members, "home", block_nodes)
        .where("parts > 1")
        .selectExpr("*", "explode(array(0, 1)) AS deal")
        .withColumn(
            "block", F.expr("xxhash64(home, deal, pmod(xxhash64(deal, node), parts))")
        )
        .selectExpr(
            "block AS low_block",
            "block AS high_block",
            "block",
            "node",
            "n_shingles",
            "signature",
        )
    )


def _banded_tiles(
    members: DataFrame, keys: DataFrame, similarity: Similarity, block_nodes: int
) -> DataFrame:
    """Assign each node to a tile with every size-compatible block outside its cluster that shares one of its keys."""
    banded = materialize(
        members.selectExpr(
            "*",
            f"xxhash64(crowd IS NULL, coalesce(crowd, home), {similarity.band}) AS shelf",
        )
    )
    blocks = _with_block_count(banded, "shelf", block_nodes).selectExpr(
        "node",
        "crowd",
        "shelf",
        "xxhash64(shelf, pmod(xxhash64(node), parts)) AS block",
    )
    block_keys = materialize(keys.drop("holders").join(blocks, "node"))
    other_cols = exprs("crowd AS other_crowd", "shelf AS other_shelf")
    size_bounds = exprs("min(n_shingles) AS smallest", "max(reach) AS furthest")
    size_filter = "reach >= smallest AND furthest >= n_shingles"
    buckets, other_blocks = run_concurrently(
        keys.sparkSession,
        lambda: materialize(block_keys.groupBy("key", *other_cols).agg(*size_bounds)),
        lambda: materialize(
            block_keys.selectExpr(
                "key", "shelf AS its_shelf", "block AS other_block"
            ).distinct()
        ),
    )
    # Join at bucket (shelf) level first, to prune a cluster's own blocks before they are enumerated.
    key_join = LookupJoin.plan(block_keys, ["key"], lookups_fit=False)
    bucket_matches = key_join.join(
        block_keys,
        buckets,
        "inner",
        f"{size_filter} AND coalesce(crowd != other_crowd, true)",
    )
    return materialize(
        key_join.join(bucket_matches, other_blocks, "inner", "other_shelf = its_shelf")
        .selectExpr(
            "*",
            "least(block, other_block) AS low_block",
            "greatest(block, other_block) AS high_block",
        )
        .select(*_TILE_MEMBER_COLUMNS)
        .distinct()
    )


def _map_tiles(
    members: DataFrame, func: Callable[[_Batches], Iterator[_Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's tiles in order. Most tiles are tiny, so this avoids a UDF call per tile."""

    def process_partition(batches: _Batches) -> _Batches:
        for results in batched(func(batches), _TILES_PER_BATCH):
            yield pa.record_batch(
                {
                    name: np.concatenate([result[name] for result in results])
                    for name in results[0]
                }
            )

    return (
        members.repartition(*_TILE_MEMBER_COLUMNS[:2])
        .sortWithinPartitions(*_TILE_MEMBER_COLUMNS[:2])
        .mapInArrow(process_partition, schema)
    )


def _iter_tiles(members: Iterator[tuple]) -> Iterator[tuple]:
    """Yield the membership columns, join sides and remaining columns of each tile with more than one member.

    In a single-block tile, each node is its own join side.
    """
    for (low_block, high_block), tile in groupby(members, itemgetter(0, 1)):
        columns = list(zip(*tile))
        if len(columns[0]) > 1:
            membership = dict(zip(_TILE_MEMBER_COLUMNS, map(np.array, columns)))
            yield membership, membership[
                "node" if low_block == high_block else "block"
            ], *columns[len(_TILE_MEMBER_COLUMNS) :]


def _screen_tiles(similarity: Similarity, batches: _Batches) -> Iterator[_Columns]:
    column_names = (*_TILE_MEMBER_COLUMNS, "signature", "n_shingles")
    members = (
        row
        for batch in batches
        for row in zip(*(batch[name].to_pylist() for name in column_names))
    )
    for membership, sides, signatures, sizes in _iter_tiles(members):
        is_candidate = similarity.screen(signatures, np.array(sizes), sides)
        yield {name: column[is_candidate] for name, column in membership.items()}


def _compare_tiles(
    similarity: Similarity, every_link: bool, batches: _Batches
) -> Iterator[_Columns]:
    def iter_members() -> Iterator[tuple]:
        for batch in batches:
            shingle_sets = (
                shingles
                for chunk in text_chunks(batch["text"])
                for shingles in similarity.sets(chunk)
            )
            yield from zip(
                *(
                    batch[name].to_pylist()
                    for name in (*_TILE_MEMBER_COLUMNS, "copies")
                ),
                shingle_sets,
            )

    for membership, sides, copies, shingle_sets in _iter_tiles(iter_members()):
        links = TileLinks(membership["node"], np.array(copies))
        similarity.compare(shingle_sets, sides, links, every_link)
        yield links.result()
