"""Single-machine reference implementations of the graph algorithms, used to verify the distributed versions."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np


def make_edge_case_pairs(seed):
    """Generate edges with a hub, a dense core, paths, cycles, small components, duplicates, self-loops and null ids."""
    rng = random.Random(seed)
    ids = rng.sample([*range(-40, 120), 2**40, 2**63 - 1, -(2**63)], 163)
    cluster = ids[:60]
    path = ids[60:74]
    cycle = ids[74:86]
    clique = ids[86:93]
    remaining = ids[93:]
    pairs = [(rng.choice(cluster), rng.choice(cluster)) for _ in range(150)]
    pairs += [(person, cluster[0]) for person in cluster[5:50]] + [
        (cluster[0], person) for person in cluster[30:]
    ]
    pairs += [
        *pairwise([cluster[1], *path]),
        *pairwise([*cycle, cycle[0]]),
        (cycle[3], cluster[2]),
    ]
    pairs += [*combinations(clique, 2), (clique[0], cluster[3])]
    for start in range(0, len(remaining), 5):
        pairs += [
            tuple(rng.sample(remaining[start : start + 5], 2))
            for _ in range(rng.randrange(1, 8))
        ]
    pairs += [(b, a) for a, b in pairs if rng.random() < 0.3]
    return [
        *pairs,
        *pairs[:15],
        (500, 500),
        (501, None),
        (None, 502),
        (None, None),
        (None, cluster[0]),
    ]


def declared(pairs):
    adjacency = defaultdict(set)
    for a, b in pairs:
        if a is not None and b is not None and a != b:
            adjacency[a].add(b)
    return dict(adjacency)


def build_undirected_adjacency(pairs):
    return declared([*pairs, *((b, a) for a, b in pairs)])


def collect_person_ids(pairs, profile_ids=()):
    return sorted(
        {*profile_ids, *(endpoint for pair in pairs for endpoint in pair)} - {None}
    )


def search(adjacency, source):
    """Run a breadth-first search from ``source`` and return distances and shortest-path counts per reachable person."""
    distances = {source: 0}
    path_counts = Counter({source: 1})
    queue = [source]
    for person in queue:
        for neighbour in adjacency.get(person, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[person] + 1
                queue.append(neighbour)
            if distances[neighbour] == distances[person] + 1:
                path_counts[neighbour] += path_counts[person]
    return distances, path_counts


def connected_components(adjacency, person_ids):
    reachable = {person: search(adjacency, person)[0] for person in person_ids}
    components = {
        person: [other for other in reachable[person] if person in reachable[other]]
        for person in person_ids
    }
    return [
        (person, min(component), len(component))
        for person, component in components.items()
    ]


def shortest_paths(pairs, person_ids, centre):
    adjacency = build_undirected_adjacency(pairs)
    distances, _ = search(adjacency, centre)
    predecessors = {
        p: [
            neighbour
            for neighbour in adjacency.get(p, ())
            if distances[neighbour] == distances[p] - 1
        ]
        for p in distances
    }
    return [
        (person, distances.get(person), min(predecessors.get(person, ()), default=None))
        for person in person_ids
    ]


def core_numbers(pairs):
    adjacency = build_undirected_adjacency(pairs)
    cores = {}
    k = 0
    while adjacency:
        min_degree_person = min(adjacency, key=lambda person: len(adjacency[person]))
        cores[min_degree_person] = k = max(k, len(adjacency[min_degree_person]))
        for neighbour in adjacency.pop(min_degree_person):
            adjacency[neighbour].remove(min_degree_person)
    return cores


def page_ranks(pairs, person_ids):
    adjacency = declared(pairs)
    index = {person: i for i, person in enumerate(person_ids)}
    transition_matrix = np.zeros((len(person_ids), len(person_ids)))
    for person in person_ids:
        friends = adjacency.get(person, person_ids)
        transition_matrix[[index[friend] for friend in friends], index[person]] = (
            1 / len(friends)
        )
    return dict(
        zip(
            person_ids,
            np.linalg.solve(
                np.eye(len(person_ids)) - 0.85 * transition_matrix,
                np.full(len(person_ids), 0.15),
            ),
        )
    )


def most_frequent(values):
    counts = Counter(values)
    return min(counts, key=lambda value: (-counts[value], value))


def detect_communities(pairs):
    adjacency = declared(pairs)
    reciprocal = build_undirected_adjacency(
        [(a, b) for a in adjacency for b in adjacency[a] if a in adjacency.get(b, ())]
    )
    labels = {person: person for person in reciprocal}
    for _ in range(10):
        labels = {
            person: most_frequent(
                labels[other] for other in [person, *reciprocal[person]]
            )
            for person in reciprocal
        }
    sizes = Counter(labels.values())
    return [(person, label, sizes[label]) for person, label in labels.items()]


def suggest_friends(pairs, k):
    adjacency, rows = declared(pairs), []
    for person, friends in adjacency.items():
        mutual_counts = Counter(
            c
            for friend in friends
            for c in adjacency.get(friend, ())
            if c != person and c not in friends
        )
        top_k = sorted(
            mutual_counts, key=lambda candidate: (-mutual_counts[candidate], candidate)
        )[:k]
        rows += [
            (person, rank, candidate, mutual_counts[candidate])
            for rank, candidate in enumerate(top_k, 1)
        ]
    return rows


def betweenness(pairs):
    adjacency = build_undirected_adjacency(pairs)
    bfs_results = [search(adjacency, person) for person in adjacency]
    distance_matrix = np.array(
        [
            [distances.get(other, np.nan) for other in adjacency]
            for distances, _ in bfs_results
        ]
    )
    path_counts = np.array(
        [[counts[other] for other in adjacency] for _, counts in bfs_results], float
    )
    centrality = {}
    for person, distance_row, count_row in zip(
        adjacency, np.where(distance_matrix > 0, distance_matrix, np.nan), path_counts
    ):
        on_shortest_path = distance_row[:, None] + distance_row == distance_matrix
        centrality[person] = (
            np.outer(count_row, count_row)[on_shortest_path]
            / path_counts[on_shortest_path]
        ).sum() / 2
    return centrality
