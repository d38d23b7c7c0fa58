"""Cosine nearest-neighbour search over sparse unit vectors, without materialising all pairs."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from photolocus.kernels.arrays import split_by_cost, expand_ranges

# Limits the number of products and cosines held in memory at once.
MAX_BATCH_VALUES = 1 << 16


def nearest_by_cosine(
    queries: pa.Table, documents: pa.Table, scale: int
) -> tuple[np.ndarray, ...]:
    """Return the query id, nearest document id and squared distance for each query that shares a term with a document.

    Both tables are postings ``(id, term, weight)``. Distances are integers in units of ``1 / scale``, and ties are
    broken by lowest id. Products are summed in term order, so the result is independent of input row order.
    """
    vocabulary = documents["term"].unique().sort()
    query_terms, doc_terms = (
        pc.index_in(table["term"], vocabulary).fill_null(-1).to_numpy()
        for table in (queries, documents)
    )
    doc_ids, columns = np.unique(documents["id"].to_numpy(), return_inverse=True)
    order = doc_terms.argsort()
    doc_freqs = np.bincount(doc_terms)
    columns = columns[order]
    doc_weights = documents["weight"].to_numpy()[order]

    order = np.lexsort((query_terms, queries["id"].to_numpy()))
    order = order[query_terms[order] >= 0]
    query_ids, rows = np.unique(queries["id"].to_numpy()[order], return_inverse=True)
    query_weights = queries["weight"].to_numpy()[order]
    offsets = rows.searchsorted(np.arange(len(query_ids) + 1))
    starts = (doc_freqs.cumsum() - doc_freqs)[query_terms[order]]
    counts = doc_freqs[query_terms[order]]

    n_docs, (nearest_ids, distances) = len(doc_ids), np.zeros(
        (2, len(query_ids)), np.int64
    )
    for start, stop in split_by_cost(
        np.bincount(rows, counts) + n_docs, MAX_BATCH_VALUES
    ):
        terms = slice(offsets[start], offsets[stop])
        term_idx, posting_idx = expand_ranges(starts[terms], counts[terms])
        flat_idx = ((rows[terms] - start) * n_docs)[term_idx] + columns[posting_idx]
        cosines = np.bincount(
            flat_idx,
            query_weights[terms][term_idx] * doc_weights[posting_idx],
            (stop - start) * n_docs,
        )
        batch_distances = np.rint((2 - 2 * cosines) * scale).reshape(-1, n_docs)
        nearest_ids[start:stop], distances[start:stop] = doc_ids[
            batch_distances.argmin(axis=1)
        ], batch_distances.min(axis=1)
    return query_ids, nearest_ids, distances
