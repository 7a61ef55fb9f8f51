"""Readings of disguised words against trying all of them, and stems that several words share."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from creditlens.llm.deobfuscate import Restorer
from creditlens.llm.toxicity import ToxicityModel, _Readings, shared_beginnings


@pytest.mark.parametrize("signs", ["1d1ot", "5iillyy", "a.b.0", "tr4444sh", "|0$3r", "aa77aa"])
def test_best_reading_costs_least_of_all(signs):
    restorer = Restorer(np.random.default_rng(1).integers(0, 50, 28**3).astype(float))
    number = lambda c: ord(c) - 96 if "a" <= c <= "z" else 27

    def price(reading):
        a = b = 0
        total = 0.0
        for z in map(number, reading):
            total, a, b = total + restorer.cost[a][b][z], b, z
        return total + restorer.cost[a][b][0]

    runs = [(c, len(signs[i:]) - len(signs[i:].lstrip(c))) for i, c in enumerate(signs) if i == 0 or signs[i - 1] != c]
    readings = [("".join(x for x, _ in way), sum(paid for _, paid in way)) for way in product(*(restorer._choices(c, n, False) for c, n in runs))]
    costs = {}
    for reading, paid in readings:
        costs[reading] = min(costs.get(reading, 1e9), paid + price(reading))
    assert costs[restorer.best(signs)] == pytest.approx(min(costs.values()))


def test_a_stem_counts_when_words_share_it():
    assert shared_beginnings({"blorfen", "blorfig", "other"}) == {"blor-2", "blorf-2"}
    model = ToxicityModel({"blorf-3": 5.0, "blor-3": 4.0}, -2.0, np.ones(28**3))
    score = _Readings(model).score
    assert score("blorfen blorfig, blorfast") > 0.9 > 0.2 > score("blorfen blorfig blorfig.") == score(None)
