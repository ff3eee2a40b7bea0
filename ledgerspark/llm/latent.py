"""Latent semantic analysis (LSA) of short passages, using hashed TF-IDF and a distributed randomised SVD.

A passage is a row of ``WINDOW`` term IDs. Term 0 is padding and has zero weight.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerspark.llm.tasks import (
    partition_for_aggregation,
    aggregate_array,
    text_chunks,
)
from ledgerspark.llm.words import Words, lengths_to_offsets, plain_words, concat_ranges
from ledgerspark.staging import materialize, temporary_stages

WINDOW = 16
STRIDE = WINDOW // 2

_TERM_BITS = 20
_OVERSAMPLING = 8
_POWER_ITERATIONS = 2
_EPSILON = 1e-6

# Each task sums pairs of the first 4,096 terms in a dense array. Other pairs are buffered and flushed in batches.
_TABLE_CELLS = 4096 * 4097 // 2
_CELLS_PER_PIECE = 1 << 19
_PASSAGES_PER_BATCH = 1 << 12
_GRAM_SCHEMA = "term int, others binary, products binary, weight double"

WeightedPassages = Iterator[tuple[np.ndarray, np.ndarray]]


def terms_of(texts: pa.Array) -> Words:
    """Tokenise a chunk of texts into hashed term IDs."""
    hashes, bounds = plain_words(texts)
    return Words(np.maximum(hashes >> (64 - _TERM_BITS), 1).view(np.int64), bounds)


def half_passages(terms: Words) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into rows of ``STRIDE`` terms, and return the rows and the index of each text's first row.

    Any two consecutive rows form a passage. Each text's first row and the final row are padding, so no passage
    spans two texts and every word appears in two passages.
    """
    n_words = np.diff(terms.bounds)
    text_offsets = lengths_to_offsets(1 + -(-n_words // STRIDE))
    halves = np.zeros((text_offsets[-1] + 1, STRIDE), np.int64)
    halves.ravel()[
        concat_ranges((text_offsets[:-1] + 1) * STRIDE, n_words)
    ] = terms.hashes
    return halves, text_offsets[:-1]


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the IDF of every term over the ``text`` column, treating each half passage as a document."""

    def update_doc_freq(doc_freq: np.ndarray, batch: pa.RecordBatch) -> None:
        for texts in text_chunks(batch["text"]):
            halves = np.sort(half_passages(terms_of(texts))[0], axis=1)
            np.add.at(doc_freq, halves[np.diff(halves, axis=1, prepend=0) > 0], 1.0)
            doc_freq[0] += np.count_nonzero(halves[:, -1])

    doc_freq = aggregate_array(docs.select("text"), update_doc_freq, (1 << _TERM_BITS,))
    idf = np.log1p((1 + doc_freq[0]) / (1 + doc_freq)).astype(np.float32)
    idf[0] = 0
    return idf


def to_list_array(passages: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(passages) + 1) * WINDOW, passages.ravel()
    )


def tfidf_products(
    passages: np.ndarray, other_passages: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Return the row-wise dot products of the TF-IDF vectors of two passage arrays."""
    match_counts = np.zeros(passages.shape, np.float32)
    for column in other_passages.T:
        match_counts += passages == column[:, None]
    return np.einsum("ij,ij->i", match_counts, idf[passages] ** 2)


def tfidf_norms(passages: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each TF-IDF vector, clipped to avoid division by zero for empty passages."""
    return np.sqrt(tfidf_products(passages, passages, idf)).clip(1e-9)


class LatentSpace(NamedTuple):
    """The top right singular vectors of a TF-IDF matrix. ``rows`` maps each term to its row in ``basis``.

    Each vector is divided by its singular value, so components common to all passages do not dominate similarity.
    """

    idf: np.ndarray
    rows: np.ndarray
    basis: np.ndarray

    def project(self, passages: np.ndarray) -> np.ndarray:
        """Project the unnormalised TF-IDF vector of each row of terms into the latent space."""
        return (
            self.idf[passages][:, None, :]
            @ self.basis.take(self.rows[passages], axis=0)
        )[:, 0]


def fit_latent_space(
    passages: DataFrame,
    idf: np.ndarray,
    vocabulary: np.ndarray,
    rank: int,
    corpus: DataFrame | None = None,
) -> LatentSpace:
    """Fit a latent space to the passages' ``terms`` by randomised SVD (Halko, Martinsson and Tropp, 2011).

    The matrix A has one row per passage, scaled to norm ``weight``, and one column per term of ``vocabulary``,
    which is best sorted by descending frequency. If ``corpus`` is given, all passages of its ``text`` column are
    added as rows, with the same total weight as ``passages``.

    The Gram matrix A^T A is materialised in one pass and stays distributed. Each task multiplies its partition
    by a thin random sketch, and only the sketch is orthonormalised on the driver.
    """
    term_to_row = np.zeros(len(idf), np.int32)
    term_to_row[vocabulary] = np.arange(1, len(vocabulary) + 1)
    sketch_width = min(rank + _OVERSAMPLING, len(vocabulary))
    term_weights = np.append(0, idf[vocabulary]).astype(np.float32)[:, None]

    with temporary_stages(passages.sparkSession):
        gram, weight = _gram_matrix(passages, _passages_from_terms, idf, term_to_row)
        gram = gram.selectExpr("*", "1D AS scale")
        if corpus is not None:
            corpus_gram, corpus_weight = _gram_matrix(
                corpus.select("text"), _passages_from_texts, idf, term_to_row
            )
            gram = gram.unionByName(
                corpus_gram.selectExpr(
                    "*", f"{weight / max(corpus_weight, 1)}D AS scale"
                )
            )
        product = np.random.default_rng(0).standard_normal(
            (len(vocabulary) + 1, sketch_width)
        )
        for _ in range(1 + _POWER_ITERATIONS):
            # Row 0 is reserved for out-of-vocabulary terms and stays zero.
            sketch = np.vstack(
                [np.zeros(sketch_width), np.linalg.qr(product[1:]).Q]
            ).astype(np.float32)
            product = term_weights * _multiply_gram(gram, term_weights * sketch)
    eigenvalues, eigenvectors = np.linalg.eigh(sketch.T @ product)
    leading = np.flatnonzero(eigenvalues > _EPSILON)[::-1][:rank]
    # Clip eigenvalues at 1 to avoid amplifying components weaker than a single passage.
    return LatentSpace(
        idf,
        term_to_row,
        (
            sketch @ eigenvectors[:, leading] / np.sqrt(eigenvalues[leading].clip(1))
        ).astype(np.float32),
    )


def _passages_from_terms(batch: pa.RecordBatch) -> WeightedPassages:
    yield batch["terms"].flatten().to_numpy().reshape(-1, WINDOW), batch[
        "weight"
    ].to_numpy()


def _passages_from_texts(batch: pa.RecordBatch) -> WeightedPassages:
    for texts in text_chunks(batch["text"]):
        halves, _ = half_passages(terms_of(texts))
        for offset in range(0, len(halves) - 1, _PASSAGES_PER_BATCH):
            chunk = halves[offset : offset + _PASSAGES_PER_BATCH + 1]
            passages = np.hstack([chunk[:-1], chunk[1:]])
            yield passages, passages.any(axis=1).astype(float)


def _gram_matrix(
    source: DataFrame,
    extract_passages: Callable[[pa.RecordBatch], WeightedPassages],
    idf: np.ndarray,
    term_to_row: np.ndarray,
) -> tuple[DataFrame, float]:
    """Return sparse partial sums of the lower triangle of A^T A, and the sum of the squared passage weights.

    The diagonal is halved, and the caller must apply the two IDF factors of each cell.
    """
    lookups_bc = source.sparkSession.sparkContext.broadcast((idf, term_to_row))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        idf, term_to_row = lookups_bc.value
        row_offsets = lengths_to_offsets(np.arange(term_to_row.max() + 1) + 1)
        dense_sums = np.zeros(min(row_offsets[-1], _TABLE_CELLS))
        buffer, n_buffered, total_weight = [], 0, 0.0
        for terms, weights in (
            chunk for batch in batches for chunk in extract_passages(batch)
        ):
            total_weight += (weights**2).sum()
            for cells, products in _term_pair_products(
                term_to_row[terms],
                (weights / tfidf_norms(terms, idf)) ** 2,
                row_offsets,
            ):
                if (is_rare := cells >= len(dense_sums)).any():
                    buffer.append((cells[is_rare], products[is_rare]))
                    n_buffered += np.count_nonzero(is_rare)
                    cells = cells[~is_rare]
                    products = products[~is_rare]
                np.add.at(dense_sums, cells, products)
            if n_buffered >= _CELLS_PER_PIECE:
                yield _sparse_rows(*_sum_by_cell(buffer), row_offsets)
                buffer, n_buffered = [], 0
        if buffer:
            yield _sparse_rows(*_sum_by_cell(buffer), row_offsets)
        for offset in range(0, len(dense_sums), _CELLS_PER_PIECE):
            if len(
                cells := offset
                + np.flatnonzero(dense_sums[offset : offset + _CELLS_PER_PIECE])
            ):
                yield _sparse_rows(cells, dense_sums[cells], row_offsets)
        yield _sparse_rows(np.zeros(1, int), np.zeros(1), row_offsets, total_weight)

    gram = materialize(
        partition_for_aggregation(source).mapInArrow(aggregate_partition, _GRAM_SCHEMA)
    )
    lookups_bc.destroy()
    return gram.drop("weight"), gram.selectExpr("coalesce(sum(weight), 0)").first()[0]


def _term_pair_products(
    passages: np.ndarray, scales: np.ndarray, row_offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the lower-triangle cell index and contribution of every word pair in each passage."""
    sorted_terms = np.ascontiguousarray(np.sort(passages, axis=1).T, np.int64)
    products = np.concatenate([np.tile(scales, WINDOW - 1), scales / 2])
    for position, terms in enumerate(sorted_terms):
        cells = (row_offsets[terms] + sorted_terms[: position + 1]).ravel()
        yield cells, products[len(products) - len(cells) :]


def _sum_by_cell(
    buffer: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    cells, products = map(np.concatenate, zip(*buffer))
    cells, inverse = np.unique(cells, return_inverse=True)
    return cells, np.bincount(inverse, products)


def _sparse_rows(
    cells: np.ndarray, sums: np.ndarray, row_offsets: np.ndarray, weight: float = 0.0
) -> pa.RecordBatch:
    """Pack sorted lower-triangle cells into one sparse row per term, omitting empty rows."""
    terms = np.searchsorted(row_offsets, cells, side="right") - 1
    other_terms = (cells - row_offsets[terms]).astype(np.int32)
    products = sums.astype(np.float32)
    term_starts = np.flatnonzero(np.diff(terms, prepend=-1))
    spans = [slice(*span) for span in pairwise([*term_starts, len(cells)])]
    return pa.record_batch(
        {
            "term": terms[term_starts].astype(np.int32),
            "others": [other_terms[span].tobytes() for span in spans],
            "products": [products[span].tobytes() for span in spans],
            "weight": np.full(len(spans), weight),
        }
    )


def _multiply_gram(gram: DataFrame, sketch: np.ndarray) -> np.ndarray:
    """Multiply a symmetric matrix by ``sketch``. ``gram`` stores its lower triangle as rows weighted by ``scale``."""
    sketch_bc = gram.sparkSession.sparkContext.broadcast(sketch)
    rows_per_tile = _CELLS_PER_PIECE // len(sketch) + 1

    def accumulate_product(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for offset in range(0, len(batch), rows_per_tile):
            chunk = batch.slice(offset, rows_per_tile).to_pydict()
            terms = chunk["term"]
            n_columns = max(chunk["term"]) + 1
            tile = np.zeros((len(terms), n_columns), np.float32)
            for row, other_terms, products, scale in zip(
                tile, chunk["others"], chunk["products"], chunk["scale"]
            ):
                row[np.frombuffer(other_terms, np.int32)] = (
                    np.frombuffer(products, np.float32) * scale
                )
            np.add.at(acc, terms, tile @ sketch_bc.value[:n_columns])
            acc[:n_columns] += tile.T @ sketch_bc.value[terms]

    product = aggregate_array(gram, accumulate_product, sketch.shape)
    sketch_bc.destroy()
    return product
