"""Recovering the turns of plain-text transcripts.

A transcript is text in which some lines open a turn with a speaker marker
("User:", "### Assistant", "[bot]"), some open one without, and others go on
with a turn.  A hidden Markov model has one state for the first line of each
role's turn and one for its further lines.  It sees of each line the kind of
marker, the length, whether it asks a question and whether it is the first.
Viterbi finds the most likely states, and the turns are rendered in one form:
``<|role|>``, a line break, the text, ``<|end|>``.

Odd input: a null or empty transcript has no turns; lines of white space belong
to the turn around them; repeated rows are parsed each for itself; an empty
table gives an empty result.  A speaker marker that stands alone on its line
opens a turn whose text begins on the next line.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ["system", "user", "assistant"]
# Names under which speakers appear in transcripts.
SPEAKERS = {
    "system": ["system", "instructions", "context"],
    "user": ["user", "human", "question", "customer", "q", "me", "you"],
    "assistant": ["assistant", "ai", "bot", "answer", "agent", "a", "model"],
}
OF_NAME = {name: i for i, role in enumerate(ROLES) for name in SPEAKERS[role]}
MARKER = re.compile(r"\s*(?:(?:#{1,4}\s*|\*\*|>\s*)?(" + "|".join(OF_NAME) + r")\s*(?:\*\*)?\s*(?::|$)|\[(" + "|".join(OF_NAME) + r")\]|<(" + "|".join(OF_NAME) + r")>)\s*",
                    re.IGNORECASE)
LENGTHS = [25, 80, 200, 500]
KINDS, STATES = 4 * 5 * 2 * 2, 2 * len(ROLES)
TURNS_SCHEMA = "conv_id bigint, turns array<struct<role:string,text:string>>, rendered string"


def observe(line: str, first: bool) -> tuple[int, str]:
    """The number of what the model sees of a line, and the line without its marker."""
    found = MARKER.match(line)
    rest = line[found.end():] if found else line
    marker = 1 + OF_NAME[next(filter(None, found.groups())).lower()] if found else 0
    length = int(np.searchsorted(LENGTHS, len(rest)))
    return ((marker * 5 + length) * 2 + rest.rstrip().endswith("?")) * 2 + first, rest


class TurnModel:
    """Log probabilities of the first state, the next state and the observation; state 2r opens a turn of role r."""

    def __init__(self, start: np.ndarray, step: np.ndarray, see: np.ndarray):
        self.start, self.step, self.see = start, step, see

    @classmethod
    def fit(cls, lines: DataFrame) -> TurnModel:
        """Learn from labelled transcripts: ``states`` and ``seen`` are arrays with a number for each line."""
        pairs = lines.select(F.explode(F.arrays_zip(
            F.concat(F.array(F.lit(-1)), F.slice("states", F.lit(1), F.size("states") - 1)).alias("before"),
            F.col("states").alias("state"), F.col("seen").alias("seen"))).alias("x")).groupBy("x.before", "x.state", "x.seen").count()
        start, step, see = np.full(STATES, 0.5), np.full((STATES, STATES), 0.5), np.full((STATES, KINDS), 0.02)
        for before, state, seen, n in pairs.collect():  # at most a row for each pair of states and observation
            see[state, seen] += n
            if before < 0:
                start[state] += n
            else:
                step[before, state] += n
        return cls(*(np.log(x / x.sum(axis=-1, keepdims=True)) for x in (start, step, see)))

    def decode(self, seen: list[int]) -> list[int]:
        """The most likely states of a transcript's lines."""
        best, back = self.start + self.see[:, seen[0]], []
        for kind in seen[1:]:
            every = best[:, None] + self.step
            back.append(every.argmax(axis=0))
            best = every.max(axis=0) + self.see[:, kind]
        states = [int(best.argmax())]
        for came in reversed(back):
            states.append(int(came[states[-1]]))
        return states[::-1]

    def turns(self, transcript: str | None) -> list[tuple[str, str]]:
        """(role, text) of each turn."""
        lines = [line for line in (transcript or "").split("\n") if line.strip()]
        if not lines:
            return []
        seen, rests = zip(*(observe(line, i == 0) for i, line in enumerate(lines)))
        turns: list[tuple[str, list[str]]] = []
        for state, line, rest in zip(self.decode(list(seen)), lines, rests):
            role = ROLES[state // 2]
            if state % 2 == 0 or not turns or turns[-1][0] != role:
                turns.append((role, [rest]))
            else:
                turns[-1][1].append(line)
        return [(role, "\n".join(part for part in text if part)) for role, text in turns]


def parse_transcripts(transcripts: DataFrame, model: TurnModel) -> DataFrame:
    """The turns of each transcript (conv_id, transcript), and all of them in the one form."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turns = [model.turns(t) for t in batch["transcript"]]
            yield pd.DataFrame({
                "conv_id": batch["conv_id"], "turns": [[{"role": r, "text": t} for r, t in some] for some in turns],
                "rendered": ["\n".join(f"<|{r}|>\n{t}\n<|end|>" for r, t in some) for some in turns]})

    return transcripts.select("conv_id", "transcript").mapInPandas(parse, TURNS_SCHEMA)
