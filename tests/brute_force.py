"""Brute-force reference implementations in plain Python. A catalog is a dict from item id to feature list."""

import math
from collections import Counter, defaultdict
from itertools import combinations


def ranks(features):
    return {
        feature: rank
        for rank, feature in enumerate(features or [], 1)
        if feature is not None
    }


def score(features, other_features):
    left = ranks(features)
    right = ranks(other_features)
    return sum(
        15 - 2 * rank - abs(rank - right[feature])
        for feature, rank in left.items()
        if feature in right
    )


def full_list(catalog, item):
    feature_set = set(ranks(catalog[item]))
    related = [
        other
        for other, features in catalog.items()
        if other != item and feature_set.intersection(features or [])
    ]
    entries = [(other, score(catalog[item], catalog[other])) for other in related]
    return sorted(entries, key=lambda entry: (-entry[1], entry[0]))


def lists(catalog, limit=None):
    return {item: full_list(catalog, item)[:limit] for item in catalog}


def list_rows(entries_by_item):
    return [
        (item, *entry, position)
        for item, entries in entries_by_item.items()
        for position, entry in enumerate(entries, 1)
    ]


def components(nodes, edges):
    """Find connected components and return ``(node, smallest member, component size)`` for every node."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    ]


def related_components(catalog):
    return components(catalog, [row[:2] for row in list_rows(lists(catalog))])


def franchise_clusters(catalog, threshold=33):
    strong_edges = {
        (item, other)
        for item, other, weight, _ in list_rows(lists(catalog))
        if weight >= threshold
    }
    mutual_edges = [pair for pair in strong_edges if pair[::-1] in strong_edges]
    degrees = Counter(item for item, _ in mutual_edges)
    return [
        (item, degrees[item], *cluster)
        for item, *cluster in components(degrees, mutual_edges)
    ]


def pagerank(catalog):
    out_edges = {
        item: [entry for entry in entries if entry[1] > 0]
        for item, entries in lists(catalog, 10).items()
    }
    scores = dict.fromkeys(catalog, 1 / len(catalog))
    for _ in range(200):
        contributions = dict.fromkeys(catalog, 0.0)
        for item, entries in out_edges.items():
            total_weight = sum(weight for _, weight in entries)
            for other, weight in entries:
                contributions[other] += 0.85 * scores[item] * weight / total_weight
        teleport = (1 - sum(contributions.values())) / len(catalog)
        scores = {
            item: contribution + teleport
            for item, contribution in contributions.items()
        }
    return list(scores.items())


def browse_distance(catalog, front_page):
    top_ten = lists(catalog, 10)
    visited = {item: (0, item) for item in front_page}
    queue = sorted(front_page)
    for item in queue:
        for other, _ in top_ten[item]:
            if other not in visited:
                visited[other] = (visited[item][0] + 1, visited[item][1])
                queue.append(other)
    return [(item, *visited.get(item, (None, None))) for item in catalog]


def communities(catalog):
    neighbors = {item: {item} for item in catalog}
    for item, other, *_ in list_rows(lists(catalog, 10)):
        neighbors[item].add(other)
        neighbors[other].add(item)
    labels = {item: item for item in catalog}
    for _ in range(10):
        label_counts = {
            item: Counter(labels[neighbor] for neighbor in neighbors[item])
            for item in catalog
        }
        labels = {
            item: max(sorted(counts), key=counts.get)
            for item, counts in label_counts.items()
        }
    sizes = Counter(labels.values())
    return [(item, label, sizes[label]) for item, label in labels.items()]


def find_cycles(successors):
    result = []
    for start in successors:
        path = [start]
        while successors[path[-1]] not in path:
            path.append(successors[path[-1]])
        cycle_start = path.index(successors[path[-1]])
        result.append(
            (start, min(path[cycle_start:]), len(path) - cycle_start, cycle_start)
        )
    return result


def autoplay_loops(catalog):
    return find_cycles(
        {item: other for item, other, *_ in list_rows(lists(catalog, 1))}
    )


def diversified(catalog):
    result = []
    for item, entries in lists(catalog).items():
        covered = set()
        for position in range(1, min(len(entries), 5) + 1):
            uncovered = [
                None if feature in covered else feature for feature in catalog[item]
            ]
            marginal_scores = [score(uncovered, catalog[other]) for other, _ in entries]
            other, total_score = entries.pop(
                marginal_scores.index(max(marginal_scores))
            )
            covered.update(catalog[other])
            result.append((item, position, other, total_score, max(marginal_scores)))
    return result


def capped_exposure(catalog):
    pages = defaultdict(list)
    exposure_counts = Counter()
    for item, other, pair_score, _ in sorted(
        list_rows(lists(catalog, 10)), key=lambda row: (-row[2], row[0], row[1])
    ):
        if len(pages[item]) < 3 and exposure_counts[other] < 5:
            pages[item].append((other, pair_score))
            exposure_counts[other] += 1
    return list_rows(pages)


def frequent_sets(catalog):
    baskets = [
        sorted(ranks(features)) for features in catalog.values() if ranks(features)
    ]
    freq = Counter(feature for basket in baskets for feature in basket)
    support = Counter(
        itemset
        for basket in baskets
        for size in range(2, 6)
        for itemset in combinations(
            [feature for feature in basket if freq[feature] >= 5], size
        )
    )
    return [
        (
            list(itemset),
            count,
            count
            / len(baskets)
            / math.prod(freq[feature] / len(baskets) for feature in itemset),
        )
        for itemset, count in support.items()
        if count >= 5
    ]


def starters(catalog):
    feature_sets = {
        item_id: set(features or []) - {None} for item_id, features in catalog.items()
    }
    coverage = {
        item_id: {
            other_id for other_id in feature_sets if features & feature_sets[other_id]
        }
        for item_id, features in feature_sets.items()
    }
    selected, covered = [], set()
    for position in range(1, 21):
        best = max(
            sorted(coverage), key=lambda item_id: len(coverage[item_id] - covered)
        )
        if newly_covered := coverage[best] - covered:
            covered |= newly_covered
            selected.append((position, best, len(newly_covered), len(covered)))
    return selected
