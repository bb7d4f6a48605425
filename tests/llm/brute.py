"""Brute-force reference implementations of the operators, used as test oracles."""

from __future__ import annotations

import hashlib
import math
import re
import string
from collections import Counter
from collections.abc import Iterable

import numpy as np
import xxhash

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_SECRET_RULES = [
    ("assign", re.compile(_ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]
_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return _WORD.findall(text or "")


def windows(items: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def secrets(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, match.start(), match.end())
        for kind, pattern, group, min_length in _SECRET_RULES
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def text_statistics(text: str | None) -> dict[str, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = windows(tokens, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def remove_near_duplicate_lines(
    texts: list[str | None], threshold_pct: int
) -> list[str | None]:
    """Remove lines whose Jaccard similarity to any earlier line is at least ``threshold_pct`` percent."""
    seen: list[set[str]] = []

    def should_keep(line: str) -> bool:
        tokens = set(words(line))
        is_dup = tokens and any(
            100 * len(tokens & other) >= threshold_pct * len(tokens | other)
            for other in seen
        )
        seen.append(tokens)
        return not is_dup

    return [text and "\n".join(filter(should_keep, text.split("\n"))) for text in texts]


def simhash(text: str | None) -> int:
    tokens = words((text or "").translate(_ASCII_LOWERCASE_TABLE))
    shingles = windows(tokens, min(4, len(tokens))) if tokens else []
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def connected_components(fingerprints: list[int], max_distance: int) -> list[int]:
    """Label each fingerprint with the lowest index in its component, using all-pairs Hamming distances."""
    values = np.array(fingerprints, np.uint64)
    roots = np.full(len(fingerprints), -1)
    for root in range(len(values)):
        stack = [root] if roots[root] < 0 else []
        while stack:
            neighbours = np.flatnonzero(
                (np.bitwise_count(values ^ values[stack.pop()]) <= max_distance)
                & (roots < 0)
            )
            roots[neighbours] = root
            stack += neighbours.tolist()
    return roots.tolist()


def remove_duplicate_spans(
    docs: list[tuple[int | None, str | None]], width: int
) -> list[list[str]]:
    min_doc_ids: dict[tuple[str, ...], int] = {}
    for doc_id, text in docs:
        for window in windows(words(text), width) if doc_id is not None else ():
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    result = []
    for doc_id, text in docs:
        tokens, removed_positions = words(text), set()
        for start, window in enumerate(windows(tokens, width)):
            if doc_id is not None and min_doc_ids[window] < doc_id:
                removed_positions.update(range(start, start + width))
        result.append(
            [
                word
                for position, word in enumerate(tokens)
                if position not in removed_positions
            ]
        )
    return result


def sha256(parts: Iterable) -> str:
    return hashlib.sha256(",".join(map(str, parts)).encode()).hexdigest()


def trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[dict]:
    """Return one trie node per distinct conversation prefix by enumerating all prefixes."""
    ids_by_prefix: dict[tuple, list[int]] = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix.setdefault(tuple(turns[:depth]), []).append(conv_id)
    n_children = Counter(node[:-1] for node in ids_by_prefix if node)
    n_leaves = Counter()
    saved_tokens = Counter()
    for node, ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            n_leaves[node[:depth]] += not n_children[node]
            saved_tokens[node[:depth]] += (
                (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
            )
    return [
        {
            "conv_id": ids[0],
            "depth": len(node),
            "parent_conv_id": ids_by_prefix[node[:-1]][0] if node else None,
            "n_convs": len(ids),
            "n_children": n_children[node],
            "n_leaves": n_leaves[node],
            "saved_tokens": saved_tokens[node],
            "ends_sha256": sha256(
                conv_id for conv_id in ids if len(conversations[conv_id]) == len(node)
            ),
        }
        for node, ids in ids_by_prefix.items()
    ]


def product_quantize(
    vectors: list[list[float]], k: int, n_iter: int
) -> tuple[list[bytes], list[int], list[int]]:
    """Run k-means on four subspaces of ``vectors`` (ordered by id). Return codes, errors and flattened codebooks."""
    scaled = [
        [math.floor(1024 * value) for value in vector] + [0] * (-len(vector) % 4)
        for vector in vectors
    ]
    codes, errors, flat_codebooks = [], 0, []
    for subvectors in np.split(np.array(scaled), 4, axis=1):
        codebook = subvectors[:k].copy()
        for iteration in range(n_iter + 1):
            squared_distances = ((subvectors[:, None] - codebook) ** 2).sum(axis=2)
            nearest = squared_distances.argmin(axis=1)
            for cluster in set(nearest) if iteration < n_iter else ():
                codebook[cluster] = (
                    subvectors[nearest == cluster].sum(axis=0)
                    // (nearest == cluster).sum()
                )
        codes.append(nearest.tolist())
        errors += squared_distances.min(axis=1)
        flat_codebooks += codebook.ravel().tolist()
    return [bytes(code) for code in zip(*codes)], errors.tolist(), flat_codebooks


def personal_data(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(char) for char in value if char in string.digits]
        luhn = sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return all(float(octet) <= 255 for octet in value.split("."))
        return {
            "card": 16 <= len(digits) <= 19 and luhn % 10 == 0,
            "phone": 8 <= len(digits) <= 15,
        }.get(kind, True)

    return [
        (kind, *match.span())
        for kind, pattern in _PII_PATTERNS.items()
        if text and (kind != "email" or "@" in text)
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
