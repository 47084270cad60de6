"""Brute-force reference implementations that compute the operators' expected results."""

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import combinations

from xxhash import xxh64_intdigest


def words(text: str, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text) if lower else text,
    )


def fingerprint(text: str, shingle_size: int = 3) -> int:
    tokens = words(text, lower=True)
    shingles = (
        [
            tokens[i : i + shingle_size]
            for i in range(max(len(tokens) - shingle_size + 1, 1))
        ]
        if tokens
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes, edges) -> dict:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}


def find_near_duplicate_groups(
    fingerprints: dict[int, int], max_distance: int = 2
) -> dict[int, int]:
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return components(fingerprints, edges)


def find_exact_duplicate_groups(texts: dict[int, str]) -> dict[int, list[int]]:
    """Map each document ID to its duplicate group, with the retained document listed first."""
    groups = defaultdict(list)
    for doc_id in sorted(texts, key=lambda doc_id: (-len(texts[doc_id]), doc_id)):
        groups["".join(words(texts[doc_id]))].append(doc_id)
    return {doc_id: group for group in groups.values() for doc_id in group}


def find_repeated_bytes(texts: dict[int, str], length: int) -> dict[int, set[int]]:
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    counts = Counter(
        data[i : i + length]
        for data in encoded.values()
        for i in range(len(data) - length + 1)
    )
    return {
        doc_id: _get_covered_positions(
            (
                i
                for i in range(len(data) - length + 1)
                if counts[data[i : i + length]] > 1
            ),
            length,
        )
        for doc_id, data in encoded.items()
    }


def find_repeated_bytes_or_words(
    texts: dict[int, str], length: int, n_words: int
) -> dict[int, set[int]]:
    """Return the byte positions covered by repeated substrings of ``length`` bytes or ``n_words`` words."""
    removed = find_repeated_bytes(texts, length)
    occurrences = defaultdict(set)
    for doc_id, text in texts.items():
        data = text.encode()
        backward_spans = [
            (len(data) - end, len(data) - start)
            for start, end in _find_shortest_word_spans(data[::-1], n_words)
        ]
        for start, end in _find_shortest_word_spans(data, n_words) + backward_spans:
            if end - start < length:
                occurrences[data[start:end]].add((doc_id, start, end))
    for spans in occurrences.values():
        for doc_id, start, end in spans if len(spans) > 1 else ():
            removed[doc_id].update(range(start, end))
    return removed


def find_previously_seen_words(
    texts: dict[int, str], length: int
) -> dict[int, set[int]]:
    seen, removed = set(), {}
    for doc_id in sorted(texts):
        tokens = words(texts[doc_id])
        ngrams = [
            " ".join(tokens[i : i + length]) for i in range(len(tokens) - length + 1)
        ]
        removed[doc_id] = _get_covered_positions(
            (i for i, ngram in enumerate(ngrams) if ngram in seen), length
        )
        seen.update(ngrams)
    return removed


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def _find_shortest_word_spans(data: bytes, n_words: int) -> list[tuple[int, int]]:
    """Return the shortest (start, end) span of ``n_words`` words at each byte offset, counting partial words."""
    matches = list(re.finditer(rb"[^\x20\x09-\x0D]+", data))
    last_word_indexes = (
        bisect_right(matches, start, key=re.Match.end) + n_words - 1
        for start in range(len(data))
    )
    return [
        (start, matches[last].start() + 1)
        for start, last in enumerate(last_word_indexes)
        if last < len(matches)
    ]


def _get_covered_positions(starts, length: int) -> set[int]:
    return set().union(*(range(start, start + length) for start in starts))
