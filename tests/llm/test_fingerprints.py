"""SimHash links against a brute-force comparison of all fingerprints."""

import re

import numpy as np
import pytest
import xxhash

from tickstream.llm import fingerprints

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = [f"word{i}" for i in range(400)]
# Made-up texts: near copies, exact copies, short, empty and null ones, and a run of odd characters.
TEXTS = [
    " ".join(WORDS), " ".join([*WORDS, "end"]), " ".join(WORDS[1:]), " ".join(WORDS).upper(), "\t\n".join(WORDS), " ".join(reversed(WORDS)),
    None, "", " \v ", "one", "One", "one two three", "ÉTÉ naïve ß 日本語\x1cx", " ".join(WORDS * 60), "a\x00b c d e f",
]


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance=4):
    found = list(range(len(prints)))
    for i, one in enumerate(prints):
        for j in range(i):
            if (one ^ prints[j]).bit_count() <= distance and found[i] != found[j]:
                low, high = sorted((found[i], found[j]))
                found = [low if f == high else f for f in found]
    return found


@pytest.mark.parametrize("part", [fingerprints.PART, 3])
def test_links_equal_brute_force(spark, part):
    rows = [(i, text, i) for i, text in enumerate(TEXTS)] + [(None, "one", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `print` int").repartition(3)
    prints = [plain_fingerprint(t) for t in TEXTS]
    got = sorted(map(tuple, fingerprints.link_fingerprints(docs, part=part).collect()))
    assert got == [(i, f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, plain_components(prints)))]
    assert len({c for _, _, c in got}) < len(TEXTS)
    assert fingerprints.link_fingerprints(docs.limit(0)).count() == 0


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    for size in (1, 50, 3000):
        monkeypatch.setattr(fingerprints.blocks, "PIECE_BYTES", size)
        for text in (TEXTS[0], "one two three", "one", "  "):
            assert fingerprints.fingerprint(text.encode()) == plain_fingerprint(text)


def test_index_search_equals_brute_force():
    random = np.random.default_rng(7)
    for _ in range(60):
        size = int(random.integers(1, 120))
        prints = random.integers(0, 1 << 63, 3, dtype=np.uint64)[random.integers(0, 3, size)]
        for _ in range(int(random.integers(0, 12))):
            prints = prints ^ (np.uint64(1) << random.integers(0, 64, size).astype(np.uint64))
        nodes = random.integers(0, 2, size)
        order = np.lexsort([fingerprints.gray_rank(prints), nodes])
        nodes, prints = nodes[order], prints[order]
        got = fingerprints.linked(nodes, prints)
        for node in (0, 1):
            at = np.flatnonzero(nodes == node)
            assert got[at].tolist() == [at[c] for c in plain_components([int(p) for p in prints[at]])]


@pytest.mark.parametrize("prints", [0, 1_000, 10**6, 10**9])
def test_some_mask_spares_any_four_bits(prints):
    random = np.random.default_rng(3)
    masks = fingerprints.masks(prints)
    for _ in range(300):
        changed = sum(1 << int(b) for b in random.choice(64, 4, replace=False))
        assert any(not mask & changed for mask in masks)
