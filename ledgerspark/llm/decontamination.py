"""Detect copied or paraphrased benchmark items in a corpus using latent semantic retrieval.

Each text is split into overlapping passages, weighted by TF-IDF and projected into a latent space. Passages
similar to a benchmark passage are candidates, verified by longest common subsequence and the item's answer.

The space is fitted on the benchmark passages and all corpus passages, with equal total weight for the two sets.
It therefore spans the queries, and every corpus passage is then searched in it. The benchmark is processed in
size-limited blocks, each with its own space, which takes one pass over the corpus to fit. An additional pass
searches for several blocks at once. No text is shuffled.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerspark.functions import exprs
from ledgerspark.llm.latent import (
    LatentSpace,
    to_list_array,
    fit_latent_space,
    compute_idf,
    terms_of,
)
from ledgerspark.llm.leak_search import Item, LeakSearch, Queries, Thresholds
from ledgerspark.llm.stages import text_digest, row_struct, workspace
from ledgerspark.llm.tasks import text_chunks
from ledgerspark.operators.running import blockwise_totals
from ledgerspark.operators.skew import join_lookup, join_shuffled
from ledgerspark.staging import materialize

_LEAK_SCHEMA = (
    "digest binary, item_id bigint, lcs_share double, cosine double, has_answer boolean"
)
_COMMON_TERMS = 2048
_BLOCKS_PER_PASS = 12
# Captures the text after an answer marker or, if there is none, after the last question mark.
_ANSWER_PATTERN = r"(?is)^(?:.*\b(?:answer|a)\s*:|.*\?)(.*)$"


def contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matching ``item_ids`` and best match metrics.

    The metrics are ``lcs_share`` (the fraction of an item's words found in order), the passage ``cosine`` and
    ``has_answer``; clean rows get 0 and false. Null or empty texts are clean, duplicate rows each get a result,
    and other columns are ignored. ``options`` are passed to :func:`find_leaked_items`.
    """
    leaks_by_digest = find_leaked_items(docs, benchmark, **options).groupBy("digest")
    match_metrics = leaks_by_digest.agg(
        *exprs(
            "sort_array(collect_set(item_id)) AS item_ids",
            "max(lcs_share) AS lcs_share",
            "max(cosine) AS cosine",
            "max(has_answer) AS has_answer",
        )
    )
    return join_shuffled(
        docs.select("doc_id", text_digest()), materialize(match_metrics), ["digest"]
    ).selectExpr(
        "doc_id",
        "item_ids IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(lcs_share, 0) AS lcs_share",
        "coalesce(cosine, 0) AS cosine",
        "coalesce(has_answer, false) AS has_answer",
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that :func:`contamination` flags and return the rest unchanged."""
    leaked_digests = materialize(
        find_leaked_items(docs, benchmark, **options).select("digest").distinct()
    )
    return join_lookup(
        docs.select(row_struct(), text_digest()),
        leaked_digests,
        ["digest"],
        "left_anti",
    ).select("row.*")


def find_leaked_items(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: Thresholds = Thresholds(),
    rank: int = 128,
    block_bytes: int = 1 << 17,
) -> DataFrame:
    """Return each ``item_id`` found in a document's ``text``, with the match metrics and the text's ``digest``.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer`` column, which defaults to the text after
    "Answer:" or the last question mark. Items that are null or too short match nothing, as does an empty
    benchmark. Each latent space has ``rank`` dimensions and is fitted on all corpus passages and one benchmark
    block, whose size is at most ``block_bytes`` plus one item.
    """
    spark = docs.sparkSession
    with workspace(spark) as persist_result:
        idf = compute_idf(docs)
        results = [spark.createDataFrame([], _LEAK_SCHEMA).limit(0)]
        blocks = (
            (item_ids, items, _build_latent_space(items, docs, idf, rank))
            for item_ids, items in _iter_item_blocks(
                benchmark, block_bytes, thresholds.min_words
            )
        )
        results += [
            _search(docs, block_batch, thresholds)
            for block_batch in batched(blocks, _BLOCKS_PER_PASS)
        ]
        return persist_result(reduce(DataFrame.unionByName, results).distinct())


def _build_latent_space(
    items: list[Item], docs: DataFrame, idf: np.ndarray, rank: int
) -> LatentSpace:
    """Fit a latent space on all item and corpus passages, using the items' terms plus the most common terms."""
    queries = Queries.covering(items).passages
    item_passages = docs.sparkSession.createDataFrame(
        pa.table({"terms": to_list_array(queries), "weight": np.ones(len(queries))})
    )
    vocabulary = np.union1d(
        queries, np.argpartition(idf, _COMMON_TERMS)[:_COMMON_TERMS]
    )
    vocabulary = vocabulary[np.argsort(idf[vocabulary], kind="stable")]
    return fit_latent_space(
        item_passages, idf, vocabulary[vocabulary > 0], rank, corpus=docs
    )


def _iter_item_blocks(
    benchmark: DataFrame, block_bytes: int, min_words: int
) -> Iterator[tuple[list[int], list[Item]]]:
    answer_expr = (
        "answer"
        if "answer" in benchmark.columns
        else f"regexp_extract(text, r'{_ANSWER_PATTERN}')"
    )
    sized_items = benchmark.selectExpr(
        "CAST(item_id AS bigint) AS item_id",
        "coalesce(text, '') AS text",
        f"coalesce(CAST({answer_expr} AS string), '') AS answer",
    ).selectExpr("*", "8L + octet_length(text) + octet_length(answer) AS bytes")
    blocks = materialize(
        blockwise_totals(
            sized_items, [], ["item_id", "text", "answer"], {"so_far": "bytes"}
        ).selectExpr("item_id", "text", "answer", f"so_far DIV {block_bytes} AS block")
    )
    for (block_id,) in blocks.select("block").distinct().collect():
        block = (
            blocks.where(f"block = {block_id}")
            .toArrow()
            .sort_by([("item_id", "ascending"), ("text", "ascending")])
        )
        texts, answers = (
            terms_of(block[name].combine_chunks().cast(pa.large_string()))
            for name in ("text", "answer")
        )
        if len(
            valid_indices := np.flatnonzero(np.diff(texts.bounds) >= max(min_words, 1))
        ):
            yield block["item_id"].take(valid_indices).to_pylist(), [
                Item.of(texts.of(i), answers.of(i)) for i in valid_indices
            ]


def _search(
    docs: DataFrame,
    blocks: Sequence[tuple[list[int], list[Item], LatentSpace]],
    thresholds: Thresholds,
) -> DataFrame:
    # Broadcast only plain values, since this package may not be installed on executors.
    payload = [
        (item_ids, [*map(tuple, items)], tuple(space))
        for item_ids, items, space in blocks
    ]
    broadcast_blocks = docs.sparkSession.sparkContext.broadcast(payload)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searchers = [
            (
                item_ids,
                LeakSearch(
                    [Item(*item) for item in items], LatentSpace(*space), thresholds
                ),
            )
            for item_ids, items, space in broadcast_blocks.value
        ]
        for batch in batches:
            leaks, row_offset = [], 0
            for terms in map(terms_of, text_chunks(batch["text"])):
                for item_ids, searcher in searchers:
                    leaks += [
                        (row_offset + row, item_ids[item], *rest)
                        for row, item, *rest in searcher.leaks(terms)
                    ]
                row_offset += len(terms.bounds) - 1
            if leaks:
                row_indices, matched_ids, *match_metrics = map(pa.array, zip(*leaks))
                columns = [
                    batch["digest"].take(row_indices),
                    matched_ids.cast(pa.int64()),
                    *match_metrics,
                ]
                yield pa.record_batch(
                    columns, ["digest", "item_id", "lcs_share", "cosine", "has_answer"]
                )

    leaks = materialize(
        docs.select(text_digest(), "text").mapInArrow(search_partition, _LEAK_SCHEMA)
    )
    broadcast_blocks.destroy()
    return leaks
