"""Brute-force reference implementations of the operators."""

from itertools import combinations

import numpy as np
from xxhash import xxh64_intdigest

from tests.llm.support import nulls_last, split_words
from tests.support.results import sort_nulls_first


def is_similar(left, right, threshold):
    overlap = len(left & right)
    return (
        overlap * threshold.denominator
        >= (len(left) + len(right) - overlap) * threshold.numerator
    )


def brute_force_line_dedup(rows, threshold):
    """Return (id, remaining text, removed line numbers) per row. Distinct texts with one id must not share lines."""
    seen_token_sets, results = [], {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: nulls_last(row[0])
    ):
        lines, removed_lines = (text or "").split("\n"), []
        for line_number, tokens in enumerate(set(split_words(line)) for line in lines):
            if tokens and any(
                is_similar(tokens, seen_tokens, threshold)
                for seen_tokens in seen_token_sets
            ):
                removed_lines.append(line_number)
            seen_token_sets.append(tokens)
        remaining_text = "\n".join(
            line
            for line_number, line in enumerate(lines)
            if line_number not in removed_lines
        )
        results[doc_id, text] = (doc_id, text and remaining_text, removed_lines)
    return sort_nulls_first(results[row[:2]] for row in rows)


def brute_force_knn(vectors, query_ids, k):
    """Return (query id, rank, neighbour id, score) rows, using each vector's index as its id."""
    results = []
    for query_id in query_ids:
        scores = sum(
            column * value for column, value in zip(vectors.T, vectors[query_id])
        )
        neighbour_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(neighbour_ids, 1)
        ]
    return results


def signed(bits):
    return bits - (bits >> 63 << 64)


def plain_fingerprint(text):
    words = split_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def within(max_distance):
    return lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_distance


def connected_components(nodes, has_edge):
    """Map each node to its connected component by comparing all pairs."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in combinations(list(components), 2):
        if b not in components[a] and has_edge(a, b):
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components
