"""SimHash groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from creditlens.llm import simhash


def plain_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    least = {}
    for start in sorted(prints):
        if start in least:
            continue
        least[start], todo = start, [start]
        while todo:
            now = todo.pop()
            for other in prints:
                if other not in least and (prints[now] ^ prints[other]).bit_count() <= max_bits:
                    least[other] = start
                    todo.append(other)
    return least


def test_groups_match_all_pairs(documents):
    rng = random.Random(3)
    rows = [(900, None), (901, ""), (902, " \t\n"), (903, "one"), (904, "One"), (905, "zwei drei"), (906, "a b c\x1cd e f"), (907, "ÀB À b Àb c")]
    for i in range(60):
        words = [rng.choice("alpha beta gamma delta eps zeta eta theta".split()) for _ in range(rng.randint(3, 400))]
        for copy in range(rng.choice((1, 1, 3))):
            changed = words[:]
            changed[rng.randrange(len(words))] = f"w{copy}"
            rows.append((1000 - i * 3 - copy if copy else i, " ".join(changed)))
    rows = list(dict(rows).items())
    prints = {i: plain_fingerprint(t) for i, t in rows}
    groups = plain_groups(prints, 2)
    got = simhash.near_duplicates(documents(rows)).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {(i, f"{prints[i]:016x}", groups[i]) for i in prints}
    assert len(got) == len(rows) and len(set(groups.values())) < len(rows) - 5


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3, 5])
def test_bit_sliced_distances(max_bits):
    rng = np.random.default_rng(max_bits)
    members = np.unique(rng.integers(0, 2**9, 300).astype(np.uint64) << np.uint64(20))
    shifts = np.arange(20, 29, dtype=np.uint64)
    bits = np.zeros((9, -(-len(members) // 64) * 64), dtype=np.uint8)
    bits[:, : len(members)] = members[None, :] >> shifts[:, None] & np.uint64(1)
    near = simhash.within(members, np.packbits(bits, axis=1, bitorder="little").view("<u8"), shifts, max_bits)
    got = np.unpackbits(near.view(np.uint8), axis=1, count=len(members), bitorder="little")
    assert (got == (np.bitwise_count(members[:, None] ^ members[None, :]) <= max_bits)).all()


def test_chains_and_hubs_form_one_group(spark):
    chain = [(1 << i) - 1 for i in range(0, 41, 2)]
    hub = [(0xFFFF << 48 | 1 << i) for i in range(30)]
    signed = [x - (1 << 64) if x >> 63 else x for x in chain + hub]
    links = simhash.link_fingerprints(spark.createDataFrame([(x,) for x in signed], "fp long"), 2)
    roots = dict(simhash.connected_components(links).collect())
    assert {roots.get(x, x) for x in signed[: len(chain)]} == {min(signed[: len(chain)])}
    assert {roots.get(x, x) for x in signed[len(chain) :]} == {min(signed[len(chain) :])}


def test_drop_keeps_one_row_of_each_group(spark, documents):
    text = "the same long enough text stands here " * 5
    rows = [(5, text), (2, text.upper()), (2, text), (7, "other words entirely"), (8, None), (9, ""), (None, text)]
    out = simhash.drop_near_duplicates(documents(rows))
    assert sorted((r.doc_id is None, r.doc_id) for r in out.collect() if r.doc_id is not None) == [(False, 2), (False, 7), (False, 8)]
    assert out.where("doc_id is null").count() == 1
    assert out.columns == documents(rows).columns


def test_empty_table_and_clashing_names(spark, documents):
    assert simhash.near_duplicates(documents([])).count() == 0
    extra = documents([(1, "a b c d"), (2, "a b c d")]).selectExpr("*", "1 as fp", "2 as component_id", "3 as fingerprint")
    assert {r.component_id for r in simhash.near_duplicates(extra).collect()} == {1}
    assert simhash.drop_near_duplicates(extra).columns == extra.columns
