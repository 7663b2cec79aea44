"""Chat transcripts: who said which line, and one canonical form.

A transcript is plain text. Some turns start with a speaker marker, in one of
many styles, others with none. A hidden Markov model over the lines has a state
for the first and for the further lines of each role, and sees of each line its
marker, length, closing question mark and whether a blank line stands before it.
Viterbi's algorithm finds the likeliest sequence of states, from which the turns
are cut and rendered.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.llm.texts import add_columns

ROLES = ("system", "user", "assistant")
# Speaker names by role, in lower case.
SPEAKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "question", "q", "customer", "prompt", "me"),
    "assistant": ("assistant", "ai", "bot", "answer", "a", "agent", "model", "chatgpt"),
}
_ROLE_OF = {name: role for role, names in SPEAKERS.items() for name in names}
_MARKER = re.compile(r"^\s*(?:[#*\[<|]+\s*)?([A-Za-z]{1,12})\s*(?:[\]>|*]+\s*:?|:\**)\s*|^\s*#+\s*([A-Za-z]{1,12})\s*:?\s*$")
N_STATES = 2 * len(ROLES)
FEATURES = ("marker", "length", "question", "blank")
SIZES = (len(ROLES) + 1, 6, 2, 2)
TURNS = "turns array<struct<role:string,text:string>>, formatted string"


def read_line(line: str) -> tuple[int, str]:
    """The role that a line's speaker marker names (0: none), and the line without it."""
    found = _MARKER.match(line)
    role = _ROLE_OF.get((found[1] or found[2]).lower()) if found else None
    return (ROLES.index(role) + 1, line[found.end() :]) if role else (0, line)


def split_lines(text: str) -> tuple[list[str], np.ndarray]:
    """The lines of a transcript that are not blank, and the features of each."""
    lines, rows, blank = [], [], 0
    for line in text.splitlines():
        if not line.strip():
            blank = 1
            continue
        marker, rest = read_line(line)
        rows.append((marker, min(5, len(rest).bit_length() // 2), int(rest.rstrip().endswith("?")), blank))
        lines.append(rest)
        blank = 0
    return lines, np.array(rows, np.int64).reshape(-1, len(FEATURES))


class Model(NamedTuple):
    """Logarithms of the odds of each first state, step between states, and feature value in a state."""

    first: np.ndarray
    step: np.ndarray
    seen: list[np.ndarray]


def viterbi(rows: np.ndarray, model: Model) -> np.ndarray:
    """The likeliest state of each line."""
    seen = sum(table[:, rows[:, i]] for i, table in enumerate(model.seen)).T
    best, back = model.first + seen[0], np.zeros((len(rows), N_STATES), np.int64)
    for i in range(1, len(rows)):
        ways = best[:, None] + model.step
        back[i] = ways.argmax(axis=0)
        best = ways.max(axis=0) + seen[i]
    path = np.empty(len(rows), np.int64)
    path[-1] = best.argmax()
    for i in range(len(rows) - 1, 0, -1):
        path[i - 1] = back[i, path[i]]
    return path


def fit(labelled: DataFrame, text: str = "transcript", turns: str = "turns") -> Model:
    """Learn from transcripts whose turns are known: for each turn its role and number of lines that are not blank.

    ``turns`` is an array of (role, n_lines). Transcripts whose lines do not add
    up teach nothing, nor do turns whose role is null or another one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for value, known in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                _, rows = split_lines(value or "")
                known = [t for t in known or [] if t["n_lines"]]
                if not len(rows) or sum(t["n_lines"] for t in known) != len(rows):
                    continue
                states = [2 * ROLES.index(t["role"]) + (i > 0) if t["role"] in ROLES else None for t in known for i in range(t["n_lines"])]
                if states[0] is not None:
                    seen[-2, 0, states[0]] += 1
                seen.update((-1, a, b) for a, b in zip(states, states[1:], strict=False) if a is not None and b is not None)
                seen.update((f, s, v) for s, row in zip(states, rows.tolist(), strict=True) if s is not None for f, v in enumerate(row))
        columns = [pa.array([k[i] for k in seen], pa.int32()) for i in range(3)] + [pa.array(list(seen.values()), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["kind", "state", "value", "n"])

    counts = labelled.select(text, turns).mapInArrow(count, "kind int, state int, value int, n bigint")
    tables = {-2: np.ones((1, N_STATES)), -1: np.full((N_STATES, N_STATES), 0.1)} | {i: np.ones((N_STATES, n)) for i, n in enumerate(SIZES)}
    # Before any evidence, a role's first line has its own marker or none; markers rarely lie.
    tables[0] = np.full((N_STATES, SIZES[0]), 1e-4)
    for state in range(N_STATES):
        tables[0][state, [0] if state % 2 else [0, state // 2 + 1]] = 1
    # At most one row for each cell of these small tables.
    for row in counts.groupBy("kind", "state", "value").agg(F.sum("n").alias("n")).collect():
        tables[row.kind][row.state, row.value] += row.n
    odds = {kind: np.log(t / t.sum(axis=1, keepdims=True)) for kind, t in tables.items()}
    return Model(odds[-2][0], odds[-1], [odds[i] for i in range(len(SIZES))])


def find_turns(text: str, model: Model) -> list[tuple[str, str]]:
    """Role and text of each turn of a transcript."""
    lines, rows = split_lines(text)
    turns: list[tuple[str, list[str]]] = []
    last = None
    for line, state in zip(lines, viterbi(rows, model).tolist() if lines else [], strict=True):
        role = ROLES[state // 2]
        if not turns or state % 2 == 0 or role != last:
            turns.append((role, []))
        turns[-1][1].append(line)
        last = role
    return [(role, "\n".join(own).strip()) for role, own in turns]


def render(turns: list[tuple[str, str]]) -> str:
    """The canonical form: each turn's role on a line of its own, its text, and an end mark."""
    return "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in turns)


def format_transcripts(df: DataFrame, model: Model, text: str = "transcript") -> DataFrame:
    """Add the turns of each transcript, and all of them in canonical form.

    Null and blank transcripts have no turns and an empty form. Columns that have
    the names of the new ones are replaced.
    """
    sent = df.sparkSession.sparkContext.broadcast(tuple(model))

    def kernel(texts: pa.Array) -> list[pa.Array]:
        found = [find_turns(t or "", Model(*sent.value)) for t in texts.to_pylist()]
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return [pa.array([[{"role": r, "text": t} for r, t in turns] for turns in found], kind), pa.array([render(t) for t in found], pa.string())]

    return add_columns(df, text, TURNS, kernel)
