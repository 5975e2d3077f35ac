from __future__ import annotations

import random

import pytest

from ledgerlens.llm import transcripts
from llm.helpers import by_id


def chats(n, seed):
    """Made-up chats: users ask short questions, assistants answer at length; some markers are missing."""
    rng, out = random.Random(seed), []
    for i in range(n):
        markers = rng.choice([("User: ", "Assistant: "), ("Q: ", "A: "), ("[human] ", "[ai] "), ("### Question\n", "### Response\n")])
        lines, states, turns = [], [], []
        for turn in range(rng.randint(1, 6)):
            role = turn % 2
            said = ["word " * rng.randint(2, 5) + "why?"] if role == 0 else ["a long answer " * rng.randint(8, 20) + "."] * rng.randint(1, 3)
            marker = markers[role] if turn == 0 or rng.random() < 0.85 else ""
            text = (marker + "\n".join(said)).split("\n")
            lines += text
            states += [1 + role] + [4 + role] * (len(text) - 1)
            turns.append((transcripts.ROLES[1 + role], "\n".join(said)))
        out.append((i, "\n".join(lines), states, turns))
    return out


@pytest.fixture(scope="module")
def model(spark):
    rows = [(text, states) for _, text, states, _ in chats(300, 1)]
    return transcripts.train_roles(spark.createDataFrame(rows, "text string, states array<int>"))


def test_roles_are_recovered(spark, model):
    unseen = chats(300, 2)
    frame = spark.createDataFrame([(i, text, 1) for i, text, _, _ in unseen], "conv_id long, text string, turns int")
    found = by_id(transcripts.parse_transcripts(frame, model), "conv_id")
    right = [[(t.role, t.text) for t in found[i].turns] == turns for i, _, _, turns in unseen]
    assert sum(right) / len(right) > 0.95


def test_viterbi_is_the_best_path(model):
    features = [f for _, f in transcripts.described("Q: why?\nbecause it is so, and so on and on\nreally?\n\nA: yes")][:4]
    def score(path):
        total = model.first[path[0]] + sum(model.following[a, b] for a, b in zip(path, path[1:]))
        return total + sum(seen[state, f[i]] for f, state in zip(features, path) for i, seen in enumerate(model.seen))
    paths = [[a, b, c, d] for a in range(6) for b in range(6) for c in range(6) for d in range(6)]
    assert score(model.roles(features)) == pytest.approx(max(map(score, paths)))


def test_long_transcripts_follow_the_best_path(model):
    lines = [line for _, text, _, _ in chats(400, 3) for line in text.split("\n")]
    for start in range(0, 200, 4):
        text = "\n".join(lines[start : start + 2100])
        states = [transcripts.STATES[s] for s in model.roles([f for _, f in transcripts.described(text)])]
        assert [t["role"] for t in model.turns(text)] == [role for role, begins in states if begins]


def test_odd_transcripts(spark, model):
    rows = [(1, None), (2, ""), (3, " \n\n"), (4, "User: hi\n" * 7_000), (5, "User:"), (5, "User:")]
    out = transcripts.parse_transcripts(spark.createDataFrame(rows, "conv_id long, text string"), model).collect()
    turns = {r.conv_id: r.n_turns for r in out}
    assert len(out) == 6 and turns == {1: 0, 2: 0, 3: 0, 4: 7000, 5: 1}
    assert next(r.rendered for r in out if r.conv_id == 5) == "<|user|>\n\n<|end|>\n"
    assert transcripts.parse_transcripts(spark.createDataFrame([], "conv_id long, text string"), model).count() == 0
