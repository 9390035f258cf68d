from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from dockledger.llm import embeddings
from dockledger.llm.embeddings import (
    SearchConfig,
    find_near_duplicate_vectors,
    tune_index,
)
from dockledger.llm.multi_index import MultiIndex
from tests.llm.corpus import sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def exact_neighbour_counts(vectors: np.ndarray) -> np.ndarray:
    normalized = l2_normalize(vectors.astype(np.float32).astype(np.float64))
    return (normalized @ normalized.T >= 0.9).sum(axis=1) - 1


def search(table, vectors: np.ndarray):
    result = find_near_duplicate_vectors(
        table(VECTOR_SCHEMA, *enumerate(vectors.tolist()))
    )
    return result.toArrow().sort_by("vec_id")


def test_nearest_cells_are_sorted_by_distance():
    vectors = l2_normalize(np.random.default_rng(1).normal(size=(200, 7)))
    index = MultiIndex.fit(vectors, 5)
    centroids = np.array(
        [[*front, *back] for front in index.front for back in index.back]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert (
        index.nearest_cells(vectors, index.cells) == distances.argsort(axis=1)
    ).all()


def test_recalls_pairs_at_threshold_without_false_positives(table):
    rng = np.random.default_rng(2)
    anchors = l2_normalize(rng.normal(size=(2000, 64)))
    positives = make_vectors_at_cosine(anchors[:1500], 0.9001, rng)
    negatives = make_vectors_at_cosine(anchors[1500:], 0.8999, rng)
    vectors = np.concatenate([anchors, positives, negatives]) * rng.uniform(
        0.1, 9, (4000, 1)
    )
    exact_counts = exact_neighbour_counts(vectors)
    actual_counts = search(table, vectors)["n_links"].to_numpy()
    assert (actual_counts <= exact_counts).all()
    assert actual_counts.sum() / exact_counts.sum() >= 0.95

    tuned = tune_index(
        table(VECTOR_SCHEMA, *enumerate(vectors.tolist())),
        SearchConfig(sample_size=1000),
    )
    assert tuned.recall >= 0.97
    assert tuned.depth <= tuned.index.cells / 2


def test_fine_grained_index_maintains_recall_on_unseen_vectors(spark, monkeypatch):
    # Give this small dataset the index granularity of a 70-million-row table.
    monkeypatch.setattr(embeddings, "RESIDENTS_PER_CELL", Fraction(1, 64))
    rng = np.random.default_rng(4)
    training_data = pa.table({"embedding": list(rng.normal(size=(17_500, 64)))})
    index, depth, _ = tune_index(spark.createDataFrame(training_data).repartition(8))
    assert len(index.front) >= 1024

    unseen = l2_normalize(rng.normal(size=(1000, 64)))
    neighbours = make_vectors_at_cosine(unseen, 0.9001, rng)
    unseen_cells, neighbour_cells = (
        index.nearest_cells(vectors, depth) for vectors in (unseen, neighbours)
    )
    recall = (
        (
            (unseen_cells == neighbour_cells[:, :1])
            | (neighbour_cells == unseen_cells[:, :1])
        )
        .any(axis=1)
        .mean()
    )
    assert recall >= 0.95


def test_skewed_cell_is_tiled_without_double_counting_pairs(table, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE_SIDE", 100)
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.normal(size=(600, 64)))
    cluster = make_vectors_at_cosine(
        np.repeat(base_vectors[:1], 300, axis=0), 0.999, rng
    )
    vectors = np.concatenate(
        [base_vectors, cluster, cluster[:50], np.repeat(base_vectors[1:2], 200, axis=0)]
    )
    result = search(table, vectors)
    assert result["n_links"].to_pylist() == exact_neighbour_counts(vectors).tolist()
    assert result["component_id"].to_pylist() == [*range(600), *[0] * 350, *[1] * 200]


def test_handles_transitive_links_and_edge_case_vectors_and_ids(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    chain = [(3, [1.0, 0.0]), (2, [1.0, 0.4]), (1, [1.0, 1.0])]
    rows = [
        *chain,
        chain[0],
        (None, [-1.0, 0.0]),
        (4, [1.0, 0.0, 0.0]),
        (5, [2.0]),
        (6, [3.0]),
    ]
    rows += enumerate(invalid_vectors * 2, 10)
    vectors = table(VECTOR_SCHEMA, *rows).withColumns(
        {"node": lit(1), "kept": lit("x")}
    )
    expected = [(3, 2, 1, False), (3, 2, 1, False), (2, 3, 1, False), (1, 1, 1, True)]
    expected += [
        (None, 0, None, False),
        (4, 0, 4, True),
        (5, 1, 5, True),
        (6, 1, 5, False),
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id in range(10, 22)]
    assert sorted_rows(find_near_duplicate_vectors(vectors).collect()) == sorted_rows(
        expected
    )
