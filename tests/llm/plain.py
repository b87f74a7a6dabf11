"""Plain Python versions of the corpus operators, for comparison on small tables."""

import hashlib
import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def statistics(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed."""
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    inside = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside), failed


def contamination(texts, items, width=10):
    """Per text: n_words, n_hit, n_items, items_sha256."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = {}
    for item, text in items:
        words = split(text)
        n = min(width, len(words))
        for i in range(len(words) - n + 1) if n else ():
            windows.setdefault(tuple(words[i : i + n]), set()).add(str(item))
    out = []
    for text in texts:
        words, hit, found = split(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if (w := tuple(words[i : i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[w]
        out.append((len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()))
    return out


def linked(texts, width, percent):
    """Per text: the size of its shingle set and the smallest position it is linked with, directly or not."""
    sets = []
    for text in texts:
        words = WORD.findall(lower(text))
        n = min(width, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set())
    where, parent = {}, list(range(len(sets)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, s in enumerate(sets):
        for j, common in Counter(j for x in s for j in where.get(x, ())).items():
            if 100 * common >= percent * (len(s) + len(sets[j]) - common):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
        for x in s:
            where.setdefault(x, []).append(i)
    return [(len(s), root(i)) for i, s in enumerate(sets)]


def repeated_bytes(texts, width):
    """Per text: its bytes, those in strings of ``width`` bytes that start elsewhere too, their runs, and the hash of the rest."""
    datas = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + width] for d in datas for i in range(len(d) - width + 1))
    out = []
    for d in datas:
        hit = bytearray(len(d))
        for i in range(len(d) - width + 1):
            if seen[d[i : i + width]] > 1:
                hit[i : i + width] = b"\1" * width
        rest = bytes(b for b, h in zip(d, hit, strict=True) if not h)
        out.append((len(d), sum(hit), len(re.findall(b"\1+", bytes(hit))), hashlib.sha256(rest).hexdigest()))
    return out


def near(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def spelling_variants(words, shortest=6, fewest=5, times=5):
    """Per counted word: form, root, n, n_near and form_n."""
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= shortest and n >= fewest}
    around = {w: [v for v in counts if near(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in around.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= times * counts[w]}
    out = {}
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, n, len(around[w]), counts.get(form.get(w)))
    return out


def collocations(texts, support, most, longest=3):
    """lang, rank, phrase, a, l, r, n and score of the strongest phrases; ``texts`` are (lang, text)."""
    counts, totals, out = {}, Counter(), []
    for lang, text in texts:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if a >= support and len(p) > 1}
        inside = {p[i : i + n] for p, a in found.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 2 * a >= f[p[i : i + n]]}
        rows = []
        for p, a in found.items():
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if p not in inside:
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, x, y, totals[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(rows)[:most], 1)]
    return sorted(out)


def url_parts(url):
    """Host and path."""
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "", re.DOTALL)
    return (lower(m[1]), m[2]) if m else ("", "")
