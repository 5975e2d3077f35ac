"""Recovering who speaks in plain chat transcripts, and rendering them as canonical turns.

Transcripts mark speakers in many ways ("User:", "Q:", "### Response") and often not at
all. A hidden Markov model reads a transcript line by line. Its states say which role
speaks and whether the line begins a turn; it sees each line's speaker marker and its
form: whether it asks, how long it is, whether a blank line precedes it. Viterbi's
algorithm finds the most likely roles of all lines together, so that an unmarked line is
settled by its neighbours. The model's probabilities are smoothed counts over transcripts
with known roles.

Each transcript is decoded as a whole, however long it is; the way back takes one byte per
state and line.

Defined results for odd input: NULL, empty and blank transcripts have no turns and render
as an empty text; rows that repeat an id are parsed separately.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: A role beginning a turn, then the same roles going on.
STATES = tuple((role, begins) for begins in (True, False) for role in ROLES)
MARKERS = {
    "system": r"system|instructions?|context",
    "user": r"user|human|customer|question|q|me",
    "assistant": r"assistant|ai|bot|model|agent|answer|a|response",
}
NAMED = re.compile(r"^\s*(?:#{2,4}\s*|\[|<\|?|\*\*)?(?:" + "|".join(f"(?P<{role}>{names})" for role, names in MARKERS.items()) + r")(?:\s*(?::|\]|\|?>|\*\*)+|(?<=\w)\s*$)\s*", re.I)
TURN_OPEN, TURN_CLOSE = "<|{role}|>\n", "\n<|end|>\n"


def line_features(line: str, after_blank: bool) -> tuple[int, int, int, int]:
    """Marker (0 none, else 1 + its role), ends with a question, length class, follows a blank line."""
    marker = NAMED.match(line)
    return (1 + ROLES.index(marker.lastgroup) if marker else 0, int(line.rstrip().endswith("?")), min(len(line).bit_length() // 2, 5), int(after_blank))


FEATURE_SIZES = (1 + len(ROLES), 2, 6, 2)


def described(text: str | None) -> Iterator[tuple[str, tuple[int, ...]]]:
    """The lines that are not blank, with their features."""
    after_blank = True
    for line in (text or "").split("\n"):
        if line.strip():
            yield line, line_features(line, after_blank)
        after_blank = not line.strip()


class RoleModel:
    """Log probabilities of the first state, of the next state and of each feature in a state."""

    def __init__(self, first: np.ndarray, following: np.ndarray, seen: list[np.ndarray]) -> None:
        def log_share(counts: np.ndarray) -> np.ndarray:
            return np.log((counts + 0.1) / (counts + 0.1).sum(axis=-1, keepdims=True))

        self.first, self.following, self.seen = log_share(first), log_share(following), [log_share(s) for s in seen]
        # A turn goes on only with the role that began it.
        for i, (role, _) in enumerate(STATES):
            for j, (next_role, begins) in enumerate(STATES):
                if not begins and next_role != role:
                    self.following[i, j] = -np.inf
        self.first[[not begins for _, begins in STATES]] = -np.inf

    def roles(self, features: list[tuple[int, ...]]) -> list[int]:
        """The most likely state of each line."""
        back = np.zeros((len(features), len(STATES)), dtype=np.uint8)
        best = self.first
        for t, line in enumerate(features):
            if t:
                ways = best[:, None] + self.following
                back[t] = ways.argmax(axis=0)
                best = ways.max(axis=0)
            best = best + sum(seen[:, value] for seen, value in zip(self.seen, line))
        path = [int(best.argmax())]
        for step in back[:0:-1]:
            path.append(int(step[path[-1]]))
        return path[::-1]

    def turns(self, text: str | None) -> list[dict[str, str]]:
        """The transcript's turns, without speaker markers."""
        turns: list[tuple[str, list[str]]] = []
        lines = list(described(text))
        for (line, features), state in zip(lines, self.roles([features for _, features in lines])):
            role, begins = STATES[state]
            if begins:
                turns.append((role, []))
            turns[-1][1].append(NAMED.sub("", line, count=1) if begins and features[0] else line)
        return [{"role": role, "text": "\n".join(said).strip()} for role, said in turns]


def train_roles(lines: DataFrame) -> RoleModel:
    """The model from ``lines``: (text, roles), a transcript and the state of each line that is not blank."""
    shapes = [(len(STATES),), (len(STATES), len(STATES)), *((len(STATES), n) for n in FEATURE_SIZES)]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            totals = [np.zeros(shape, dtype=np.int64) for shape in shapes]
            for text, states in zip(batch["text"], batch["states"]):
                before = None
                for (_, features), state in zip(described(text), states):
                    totals[0 if before is None else 1][state if before is None else (before, state)] += 1
                    for total, value in zip(totals[2:], features):
                        total[state, value] += 1
                    before = state
            yield pd.DataFrame([(i, cell, int(n)) for i, total in enumerate(totals) for cell, n in enumerate(total.ravel()) if n], columns=["part", "cell", "n"])

    totals = [np.zeros(shape) for shape in shapes]
    counted = lines.select("text", "states").mapInPandas(count, "part int, cell int, n long")
    for row in counted.groupBy("part", "cell").agg(F.sum("n").alias("n")).collect():
        totals[row["part"]].ravel()[row["cell"]] = row["n"]
    return RoleModel(totals[0], totals[1], totals[2:])


def parse_transcripts(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """Per transcript: conv_id, n_turns, turns (role, text), rendered."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turns = [model.turns(text) for text in batch["text"]]
            rendered = ["".join(TURN_OPEN.format(role=t["role"]) + t["text"] + TURN_CLOSE for t in found) for found in turns]
            yield pd.DataFrame({"conv_id": batch["conv_id"], "n_turns": [len(t) for t in turns], "turns": turns, "rendered": rendered})

    schema = "conv_id long, n_turns long, turns array<struct<role:string,text:string>>, rendered string"
    return transcripts.select(F.col("conv_id").cast("long"), "text").mapInPandas(run, schema)
