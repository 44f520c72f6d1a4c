"""Collapsing of logged conversations; all turns are made up for the tests."""

import random

from breachboard.llm.chat import render_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def test_keeps_exactly_the_maximal_conversations(spark):
    rng = random.Random(2)
    talks = {k: [rng.choice("ab") for _ in range(rng.randint(1, 5))] for k in range(80)}
    rows = [(k, n, "user" if n % 2 == 0 else "assistant", t) for k, ts in talks.items() for n, t in enumerate(ts)]
    rng.shuffle(rows)
    got = {r.conv_id: r for r in render_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    whole = {tuple(t) for t in talks.values()}
    maximal = {t for t in whole if not any(o != t and o[: len(t)] == t for o in whole)}
    assert {tuple(talks[k]) for k in got} == maximal and len(got) == len(maximal)
    for k, row in got.items():
        same = [c for c, t in talks.items() if t == talks[k]]
        assert k == min(same) and row.copies == len(same)
        said = [row.text[s.start : s.end] for s in row.assistant_spans]
        assert said == talks[k][1::2]


def test_odd_turns(spark):
    rows = [
        (1, 0, "user", "hi <|end|>"), (1, 0, "user", "hi <|end|>"), (1, None, None, None),
        (None, 0, "user", "lost"), (2, 0, "user", ""), (2, 1, "assistant", ""), (3, 0, "user", None),
    ]
    got = {r.conv_id: r for r in render_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1].text == "<|user|>\nhi < |end|><|end|>\n<|unknown|>\n<|end|>\n" and got[1].n_turns == 2
    assert render_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
