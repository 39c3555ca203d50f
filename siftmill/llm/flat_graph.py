"""Per-shard construction and search of a flat proximity graph (Subramanya et al., "DiskANN", 2019).

Vectors have unit length. Search and pruning use cosine distance (1 - cosine), half the squared Euclidean distance.
"""

import numpy as np

BLOCK_ROWS = 128
# Small enough for the vectors on both sides to fit in the CPU cache.
PAIR_BATCH_SIZE = 1 << 9
KMEANS_ITERATIONS = 6


def nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of true entries. Much faster than ``np.nonzero`` for sparse masks."""
    flat_indices = np.flatnonzero(mask)
    rows = flat_indices // mask.shape[1]
    return rows, flat_indices - rows * mask.shape[1]


def paired_dot_products(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Return the dot product of ``left[left_indices[i]]`` and ``right[right_indices[i]]`` for each ``i``."""
    products = np.empty(len(left_indices), left.dtype)
    for batch in (
        slice(start, start + PAIR_BATCH_SIZE)
        for start in range(0, len(left_indices), PAIR_BATCH_SIZE)
    ):
        products[batch] = np.einsum(
            "ij,ij->i",
            left.take(left_indices[batch], axis=0),
            right.take(right_indices[batch], axis=0),
        )
    return products


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (vectors**2).sum(axis=1)[:, None]
        - 2 * vectors @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def fit_kmeans(vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    """Return k-means centroids. The first rows seed the clusters, so ``vectors`` must be in random order."""
    centroids = vectors[:num_clusters].copy()
    for _ in range(KMEANS_ITERATIONS):
        membership = (
            squared_distances(vectors, centroids).argmin(axis=1)
            == np.arange(len(centroids))[:, None]
        )
        non_empty = membership.any(axis=1)
        centroids[non_empty] = (
            membership[non_empty]
            @ vectors
            / membership[non_empty].sum(axis=1, keepdims=True)
        )
    return centroids


def medoids(vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    """Return the indices of the vectors nearest to the centroids of up to ``num_clusters`` clusters."""
    return np.unique(
        squared_distances(vectors, fit_kmeans(vectors, num_clusters)).argmin(axis=0)
    )


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours per node from its row of ``candidates``, padding with the node's own index.

    Each step selects the nearest candidate and prunes those that are ``alpha`` times closer to it than to the node.
    """
    candidate_vectors = vectors[candidates]
    rows = np.arange(len(nodes))
    distances = np.where(
        candidates == nodes[:, None],
        np.inf,
        1 - np.einsum("ijk,ik->ij", candidate_vectors, vectors[nodes]),
    )
    pairwise_distances = 1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
    neighbours = np.empty((len(nodes), degree), np.int64)
    for slot in range(degree):
        nearest = distances.argmin(axis=1)
        neighbours[:, slot] = np.where(
            np.isfinite(distances[rows, nearest]), candidates[rows, nearest], nodes
        )
        distances[
            (alpha**2 * pairwise_distances[rows, nearest] < distances)
            | (candidates == neighbours[:, slot, None])
        ] = np.inf
    return neighbours


def build_graph(vectors: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """Build a shard's symmetric adjacency matrix from pruned edges to nearest neighbours and random nodes."""
    num_nodes = len(vectors)
    rng = np.random.default_rng(0)
    num_nearest = min(2 * degree, num_nodes - 1)
    adjacency = np.zeros((num_nodes, num_nodes), np.bool_)
    for nodes in np.array_split(np.arange(num_nodes), -(-num_nodes // BLOCK_ROWS)):
        nearest = np.argpartition(-vectors[nodes] @ vectors.T, num_nearest, axis=1)[
            :, : num_nearest + 1
        ]
        candidates = np.hstack(
            [nearest, rng.integers(num_nodes, size=(len(nodes), degree))]
        )
        adjacency[
            nodes[:, None], robust_prune(vectors, nodes, candidates, degree, alpha)
        ] = True
    # Near-duplicates fill each other's neighbour lists; one random edge per node keeps them connected to the rest.
    adjacency[np.arange(num_nodes), np.roll(np.arange(num_nodes), 1)] = True
    np.fill_diagonal(adjacency, False)
    return adjacency | adjacency.T


def _pack_bits(mask: np.ndarray) -> np.ndarray:
    """Pack each row of a boolean matrix into 64-bit words."""
    packed_bytes = np.packbits(mask, axis=1)
    return np.pad(packed_bytes, ((0, 0), (0, -packed_bytes.shape[1] % 8))).view(
        np.uint64
    )


def _merge_k_smallest(
    smallest: np.ndarray, rows: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Merge ``values`` into the given ``rows``, keeping each row's k smallest in ascending order.

    k is the width of ``smallest``. The indices in ``rows`` must be sorted.
    """
    num_rows, k = smallest.shape
    columns = (
        k + np.arange(len(rows)) - np.searchsorted(rows, np.arange(num_rows))[rows]
    )
    merged = np.full((num_rows, columns.max(initial=k) + 1), np.inf, smallest.dtype)
    merged[:, :k], merged[rows, columns] = smallest, values
    return np.sort(merged, axis=1)[:, :k]


def range_search(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    radius: float,
    beam: int,
) -> np.ndarray:
    """Return the cosine distance from each query to every node it visited, and infinity for unvisited nodes.

    ``adjacency`` holds each node's neighbours as packed bits, and ``entry_points`` marks where each query starts. The
    greedy beam search expands the ``beam`` nearest visited nodes until none is left unexpanded. It also expands every
    visited node within ``radius``, so a dense cluster is fully traversed regardless of its size.

    The beam threshold never increases, so a node is expanded either when first visited or not at all. The cost of a
    step is proportional to the number of nodes it visits.
    """
    distances = np.full(entry_points.shape, np.inf, np.float32)
    beam_distances = np.full((len(queries), beam), np.inf, np.float32)
    visited, (rows, nodes) = _pack_bits(entry_points), nonzero_indices(entry_points)
    while len(rows):
        distances[rows, nodes] = new_distances = 1 - paired_dot_products(
            queries, rows, vectors, nodes
        )
        closer = np.flatnonzero(new_distances < beam_distances[:, -1][rows])
        beam_distances = _merge_k_smallest(
            beam_distances, rows[closer], new_distances[closer]
        )
        expanded = np.flatnonzero(
            new_distances <= np.maximum(beam_distances[:, -1], radius)[rows]
        )
        active_queries, starts = np.unique(rows[expanded], return_index=True)
        frontier = (
            np.bitwise_or.reduceat(adjacency[nodes[expanded]], starts, axis=0)
            & ~visited[active_queries]
        )
        visited[active_queries] |= frontier
        frontier_rows, nodes = nonzero_indices(
            np.unpackbits(frontier.view(np.uint8), axis=1).view(np.bool_)
        )
        rows = active_queries[frontier_rows]
    return distances


def pack_adjacency(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Convert an edge list to a bit-packed adjacency matrix with one row of 64-bit words per node."""
    adjacency = np.zeros((num_nodes, num_nodes), np.bool_)
    adjacency[sources, targets] = True
    return _pack_bits(adjacency)
