"""Plain restatements of what the text operators return, for small inputs."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def simhash(text: str | None) -> int:
    words = WORD.findall(lower(text))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(marks: dict[int, int], bits: int = 3) -> dict[int, int]:
    """The smallest id reachable through marks that differ in at most ``bits`` bits."""
    root = {i: i for i in marks}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(marks)
    for n, i in enumerate(ids):
        for k in ids[:n]:
            if (marks[i] ^ marks[k]).bit_count() <= bits:
                a, b = sorted((find(i), find(k)))
                root[b] = a
    return {i: find(i) for i in ids}


def repeats(texts: dict[int, str | None], length: int = 100) -> dict[int, tuple]:
    """n_bytes, n_removed, n_spans and kept_sha256 of each text."""
    seen: set[bytes] = set()
    found = {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            part = data[at:at + length]
            if part in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(part)
        kept = bytes(c for c, g in zip(data, gone) if not g)
        spans = len(re.findall(rb"\x01+", bytes(gone)))
        found[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return found


def statistics(text: str | None) -> tuple[int, ...]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))


def best_documents(documents: list[tuple], queries: list[tuple], top: int = 10) -> list[tuple]:
    """(item, rank, document, score) of the best documents of each query."""
    counts = {i: Counter(TERM.findall(lower(text))) for i, text in documents}
    counts = {i: terms for i, terms in counts.items() if terms}
    length = {i: sum(terms.values()) for i, terms in counts.items()}
    holding = Counter(term for terms in counts.values() for term in terms)
    found = []
    for item, text in queries:
        weights = {t: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holding[t] + 1))) for t in set(TERM.findall(lower(text)))}
        scores = []
        for i, terms in counts.items():
            normaliser = 10 + 90 * length[i] * len(counts) // sum(length.values())
            score = sum(w * (10 ** 9 * terms[t] // (1000 * terms[t] + 8 * normaliser)) for t, w in weights.items() if terms[t])
            scores += [(-score, i)] * (score > 0)
        found += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top])]
    return found


def prefix_nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes of the prefix trie of conversations, each a list of (role, text)."""
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(WORD.findall(node[-1][1])) if node else 0
        below = children[node]
        leaves[node] = sum(leaves[child] for child in below) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[child] for child in below)
        if node:
            children[node[:-1]].append(node)

    def ends(node: tuple) -> str:
        return hashlib.sha256(",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node)).encode()).hexdigest()

    return {(min(found), len(node), min(members[node[:-1]]) if node else None, len(found), len(children[node]), leaves[node],
             saved[node], ends(node)) for node, found in members.items()}
