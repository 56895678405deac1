"""Plain Python versions of the operators, for comparison on small inputs."""

import hashlib
import re
from collections import Counter

import xxhash


def equal_texts(docs):
    norm = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in docs}
    groups = {}
    for i, t in norm.items():
        groups.setdefault(t, []).append(i)
    return {(i, min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest())
            for i, t in norm.items()}


def repeats(docs, length=200):
    """Per document: bytes, removed bytes, removed runs, digest of what is left."""
    data = {i: (t or "").encode() for i, t in docs}
    seen = Counter(b[s:s + length] for b in data.values() for s in range(len(b) - length + 1))
    found = set()
    for i, b in data.items():
        gone = bytearray(len(b))
        for s in range(len(b) - length + 1):
            if seen[b[s:s + length]] > 1:
                gone[s:s + length] = b"\1" * length
        left = bytes(x for x, g in zip(b, gone) if not g)
        found.add((i, len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(left).hexdigest()))
    return found


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def similar(docs, radius=4):
    prints = {i: fingerprint(t) for i, t in docs}
    return {(i, f"{prints[i]:016x}", root) for i, root in components(
        prints, [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= radius]).items()}


def components(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def targets(sizes, weights=(5, 2, 1), most=3):
    """Target of each source (null last), by handing the excess on until none is left."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, free = {}, sum(sizes.values()), set(order)
    while free:
        total = sum(weight[s] for s in free)
        full = {s for s in free if left * weight[s] / total >= most * sizes[s]}
        if not full:
            target |= {s: left * weight[s] / total for s in free}
            break
        target |= {s: float(most * sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        free -= full
    return target


def contained(docs, items, share=0.8):
    words = lambda t: re.findall(r"[^\W_]+", (t or "").lower())
    runs = lambda w, n: {" ".join(w[i:i + n]) for i in range(len(w) - n + 1)}
    found = set()
    for item, text in items:
        w = words(text)
        n = min(5, len(w))
        for doc, body in docs:
            if n and len(runs(w, n) & runs(words(body), n)) >= share * len(runs(w, n)) - 1e-9:
                found.add((doc, item))
    return found
