"""Weak credentials count only beside complementary parts; all credentials here are made up for the test."""

from __future__ import annotations

import random

import pytest

from creditlens.llm import secrets

KEY = "Zk3vQ9xLm2Tr8bWn5Yc7Hd4F"
LINK = "https://example.com/Articles/2023/SomeTitleHereAndMore"


def _kinds(text):
    return [kind for kind, _, _ in secrets.credential_spans(text)]


@pytest.mark.parametrize("text", [LINK, f"See {LINK} and {LINK.replace('com', 'org')}.", f"{LINK}?page=2#Top", KEY])
def test_links_and_lone_keys_are_no_credentials(text):
    assert _kinds(text) == []


def test_a_key_beside_a_link_is_one():
    assert _kinds(f"{LINK} {KEY}") == ["endpoint", "secret"]
    assert _kinds(f"{KEY}\n{LINK}") == ["secret", "endpoint"]
    assert _kinds(f"{LINK}\n\n{KEY}") == []


def test_links_equal_comparing_all_parts():
    rng = random.Random(6)
    for _ in range(300):
        text = "".join(rng.choices(["x" * 5, "\n\n"], [9, 1], k=60))
        spans = []
        for _ in range(rng.randint(0, 9)):
            start = rng.randrange(len(text) - 30)
            spans.append((rng.choice(secrets.KINDS), start, start + rng.randint(1, 30)))
        certain = [s for s in spans if s[0] in ("assign", "access", "hex")]
        weak = [s for s in spans if s not in certain]

        def meets(a, b):
            first, last = sorted((a[1:], b[1:]))
            between = text[first[1] : last[0]]
            return first[1] <= last[0] and len(between) <= 20 and "\n\n" not in between

        whole = lambda s: "\n\n" not in text[s[1] : s[2]] and not text[s[1] - 1 : s[1] + 1] == "\n\n" and not text[s[2] - 1 : s[2] + 1] == "\n\n"
        if not all(map(whole, spans)):
            continue  # patterns never match across paragraphs
        want = [s for s in weak if any(o[0] in secrets.COMPLEMENTS[s[0]] and meets(s, o) for o in spans)]
        assert secrets.linked(text, certain, weak, reach=20) == want
