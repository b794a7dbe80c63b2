"""Plain, slow versions of the operations, for comparison."""

import hashlib
import re
from collections import Counter

import numpy as np
import xxhash

SPACE = "[^\x20\x09-\x0d]+"


def simhash(text, width=3):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(SPACE, lowered)
    if not words:
        return 0
    grams = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints, distance=2):
    """prints: {doc_id: fingerprint} -> {doc_id: smallest id reachable}"""
    root = {p: p for p in prints.values()}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    values = list(root)
    for i, a in enumerate(values):
        for b in values[:i]:
            if (a ^ b).bit_count() <= distance:
                root[find(a)] = find(b)
    least = {}
    for doc_id, p in prints.items():
        least[find(p)] = min(doc_id, least.get(find(p), doc_id))
    return {doc_id: least[find(p)] for doc_id, p in prints.items()}


def quality(text):
    text = text or ""
    words = re.findall(SPACE, text)
    lines = [line for line in text.split("\n") if re.search(SPACE, line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def personal_data(text):
    """Base spans as (start, rank, end, kind)."""
    def digits(found):
        return re.sub("[^0-9]", "", found)

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    return sorted((m.start(), rank, m.end(), kind) for rank, (kind, (pattern, valid)) in enumerate(kinds.items())
                  for m in re.finditer(pattern, text or "") if valid(m[0]))


def describe(spans):
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)


def license_names(text):
    """Number of words, places of the names and their labels."""
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
    names = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    found = [(i, label) for name, label in names.items() for i in range(len(words))
             if words[i:i + len(name.split())] == name.split()]
    return len(words), sorted(i for i, _ in found), ",".join(sorted({label for _, label in found}))


def transcript(turns):
    """turns: (role, text) -> digests of the turns and of what the assistant says."""
    said = "".join(text or "" for role, text in turns if role == "assistant")
    whole = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    return hashlib.sha256(whole.encode()).hexdigest(), len(said), hashlib.sha256(said.encode()).hexdigest()


def nearest(vectors, query_id, k):
    """vectors: {id: array} -> ids and distances of the k nearest others."""
    found = sorted((float(np.sqrt(((v.astype(float) - vectors[query_id].astype(float)) ** 2).sum())), i)
                   for i, v in vectors.items() if i != query_id)
    return [(i, d) for d, i in found[:k]]
