"""Slow, direct versions of what the corpus operators compute, for comparison on small tables."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def digest(text):
    return sha256(text.encode()).hexdigest()


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def personal_data(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    found = {k: [m for m in re.finditer(p, text or "") if ok(m)] for k, (p, ok) in rules.items()}
    spans = [f"{k}:{m.start()}:{m.end()}" for k, ms in found.items() for m in ms]
    return (*map(len, found.values()), digest(",".join(spans)))


def secrets(text):
    rules = {
        "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    }
    found = {k: [m for m in re.finditer(p, text or "", re.ASCII) if ok(m)] for k, (p, ok) in rules.items()}
    spans = sorted((m.start(), i, f"{k}:{m.start()}:{m.end()}") for i, (k, ms) in enumerate(found.items()) for m in ms)
    return (*map(len, found.values()), digest(",".join(s for *_, s in spans)))


def license_names(text):
    words = PLAIN.findall((text or "").translate(LOWER))
    names = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    at = sorted((i, label) for name, label in names.items() for i in range(len(words)) if words[i:i + len(name.split())] == name.split())
    return (len(words), len(at), at[0][0] if at else None, at[-1][0] if at else None, ",".join(sorted({x for _, x in at})))


def line_counts(text):
    text = text or ""
    words = SPACED.findall(text)
    lines = [x for x in text.split("\n") if SPACED.search(x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
            n < 50 or 100 * len(covered) > 50 * n)


def near_groups(rows, shingle, percent=80):
    """id: (size of the set, smallest id reachable)."""
    sets, by, group = {}, defaultdict(list), {}
    for i, text in rows:
        w = SPACED.findall((text or "").translate(LOWER))
        k = min(shingle, len(w))
        sets[i] = {tuple(w[j:j + k]) for j in range(len(w) - k + 1)} if k else set()
        group[i] = i
        for s in sets[i]:
            by[s].append(i)

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, own in sets.items():
        for j, both in Counter(j for s in own for j in by[s] if j < i).items():
            if 100 * both >= percent * (len(own) + len(sets[j]) - both):
                a, b = sorted((top(i), top(j)))
                group[b] = a
    return {i: (len(sets[i]), top(i)) for i in sets}


def benchmark_hits(rows, items, window=10):
    """id: (words, words hit, items, digest of their ids)."""
    owners = defaultdict(set)
    for item, text in items:
        w = PLAIN.findall((text or "").translate(LOWER))
        for i in range(max(1, len(w) - window + 1) if w else 0):
            owners[tuple(w[i:i + window])].add(str(item))
    sizes, out = {len(w) for w in owners}, {}
    for i, text in rows:
        w = PLAIN.findall((text or "").translate(LOWER))
        hit, found = set(), set()
        for n in sizes:
            for a in range(len(w) - n + 1):
                if (own := owners.get(tuple(w[a:a + n]))) is not None:
                    hit.update(range(a, a + n))
                    found |= own
        out[i] = (len(w), len(hit), len(found), digest(",".join(sorted(found))))
    return out


def checksum(text):
    return zlib.crc32((text or "").encode())


def joined_digest(*parts):
    return digest("".join(parts))


def manifest(rows):
    """(id, group, other fields...): (id, leaf, subroot, root, path), from sorted lists; ids may be missing or repeated."""
    def grown(nodes):
        paths, own = [[] for _ in nodes], list(range(len(nodes)))
        while len(nodes) > 1:
            for i, at in enumerate(own):
                run = nodes[at // 16 * 16:at // 16 * 16 + 16]
                paths[i].append(("".join(run[:at % 16]), "".join(run[at % 16 + 1:])))
            own = [at // 16 for at in own]
            nodes = [joined_digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
        return nodes[0], paths

    leaf = lambda row: joined_digest(*["-" if x is None else f"{len(str(x).encode())}:{x}" for x in row])
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, leaf(row)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [grown([x[2] for x in sorted(groups[g])]) for g in names]
    if not trees:
        return []
    root, tops = grown([subroot for subroot, _ in trees])
    return [(i if named else None, own, subroot, root, path + top)
            for g, (subroot, paths), top in zip(names, trees, tops, strict=True)
            for (named, i, own), path in zip(sorted(groups[g]), paths, strict=True)]


def best_documents(rows, items, k=10):
    """(item, rank, id, score) by scoring every document for every item."""
    count = lambda text: Counter(PLAIN.findall((text or "").translate(LOWER)))
    found = [(i, count(text)) for i, text in rows]
    sizes = [sum(c.values()) for _, c in found]
    texts, total = sum(n > 0 for n in sizes), sum(sizes)
    df = Counter(w for _, c in found for w in c)
    weight = {w: math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for w, n in df.items()}
    out = []
    for item, text in items:
        wanted = count(text)
        scored = []
        for (i, c), n in zip(found, sizes, strict=True):
            m = 25 + 75 * n * texts // max(1, total)
            score = sum(k * weight[w] * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w, k in wanted.items() if w in c)
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        out += [(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scored)[:k], 1)]
    return out
