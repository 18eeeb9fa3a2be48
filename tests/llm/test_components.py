"""Connected groups against a plain search."""

import random

import pytest

from fleetflow.llm.components import components


def plain_components(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for node in sorted(near):
        waiting = [] if node in found else [node]
        while waiting:
            here = waiting.pop()
            if here not in found:
                found[here] = node
                waiting += near[here]
    return found


CHANCE = random.Random(5)
CASES = {
    "none": [],
    "one star": [(1, n) for n in range(2, 30)],
    "star around its greatest": [(99, n) for n in range(30)],
    "two stars that share a leaf": [(1, 3), (2, 3), (2, 4)],
    "chain": [(n, n + 1) for n in range(70)],
    "chance": [(CHANCE.randrange(400), CHANCE.randrange(400)) for _ in range(230)],
}


@pytest.mark.parametrize("name", CASES)
def test_components_equal_a_plain_search(spark, name):
    links = [(a, b) for a, b in CASES[name] if a != b]
    odd = links[:3] + [(b, a) for a, b in links[:3]] + [(None, 7), (1, None)]
    found = components(spark.createDataFrame(links + odd, "a long, b long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == plain_components(links)
