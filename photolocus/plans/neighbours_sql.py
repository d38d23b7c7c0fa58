"""DuckDB reference queries for the exact nearest-neighbour searches, using brute-force comparison."""

from photolocus.plans.text_sql import tag_vector_ctes


def nearest_documents(k: int = 1, power: int = 2, shared_only: bool = False) -> str:
    """Build SQL for each query's ``k`` nearest documents. Requires the CTEs from :func:`tag_vector_ctes`."""

    def weight_sums_sql(photos: str, weights: str) -> str:
        return f"""(
        SELECT photo_id AS id, coalesce(sum(weight ** {power}), 0) AS size
        FROM {photos} LEFT JOIN {weights} ON photo_id = id GROUP BY photo_id)"""

    return f"""(
    SELECT photo_id, generate_subscripts(best, 1)::INT AS rank_no, unnest(best, recursive := true) FROM (
        SELECT q.id AS photo_id,
            min({{'distance': round(abs(q.size + d.size - coalesce(saved, 0)), 9), 'neighbour_id': d.id}}, {k}) AS best
        FROM {weight_sums_sql("queries", "query_weights")} q JOIN {weight_sums_sql("documents", "document_weights")} d ON true
        {"JOIN" if shared_only else "LEFT JOIN"} (
            SELECT q.id AS query, d.id AS document,
                sum(q.weight ** {power} + d.weight ** {power} - abs(q.weight - d.weight) ** {power}) AS saved
            FROM query_weights q JOIN document_weights d USING (term) GROUP BY ALL
        ) ON query = q.id AND document = d.id
        GROUP BY q.id))"""


def nearest_vectors(queries: str, candidates: str, join_condition: str = "true") -> str:
    """Build SQL for the nearest candidate to each ``(id, vector)`` query by Manhattan distance."""
    distance = (
        "list_sum([abs(pair[1] - pair[2]) FOR pair IN list_zip(q.vector, c.vector)])"
    )
    return f"""(
    SELECT id, unnest(best) FROM (
        SELECT q.id, min({{'l1_distance': round({distance}, 9), 'neighbour_id': c.id}}) AS best
        FROM {queries} q JOIN {candidates} c ON {join_condition} GROUP BY q.id))"""


TWO_NEAREST_BY_TAGS = f"""
WITH {tag_vector_ctes()} SELECT photo_id, rank_no, neighbour_id, distance AS sq_distance FROM {nearest_documents(k=2)}"""

MANHATTAN_NEAREST_BY_TAGS = f"""
WITH {tag_vector_ctes()}
SELECT photo_id, neighbour_id, distance AS l1_distance
FROM queries LEFT JOIN {nearest_documents(power=1)} USING (photo_id)"""

NEAREST_EMBEDDINGS = f"""
WITH usable AS (
    SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(embedding) = 64 AND len([value FOR value IN embedding IF isfinite(value)]) = 64)
SELECT id AS vec_id, neighbour_id, l1_distance
FROM usable LEFT JOIN {nearest_vectors("usable", "usable", "q.id <> c.id")} USING (id)"""
