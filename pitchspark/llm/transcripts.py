"""Chat turns recovered from plain transcripts.

Each line of a transcript is an observation of a hidden Markov model: how it
marks a speaker, if at all, and what kind of line it is. The states are the
roles, each as the first or a later line of a turn. Viterbi's algorithm finds
the likeliest states, and the turns are then written in one canonical form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchspark.llm.batches import utf8, with_computed

ROLES = ("system", "user", "assistant")
#: Names that transcripts give to speakers.
SPEAKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "customer", "question", "q", "me"),
    "assistant": ("assistant", "ai", "bot", "agent", "answer", "a", "model"),
}
MARKER = re.compile(
    r"\s*(?:[#>*\[<|-]+\s*)?(" + "|".join(sorted({name for names in SPEAKERS.values() for name in names}, key=len, reverse=True)) + r")"
    r"(?:\s*[\]>*|]+\s*:?|\s*:[*]*|\s*$)\s*",
    re.IGNORECASE,
)
MARKED = {name: 1 + role for role, names in enumerate(SPEAKERS.values()) for name in names}
#: Values of each feature of a line: marked speaker, length, last character, whether a blank line stands before it.
FEATURES = (1 + len(ROLES), 5, 3, 3)
STATES = 2 * len(ROLES)


def line_features(lines: list[str]) -> np.ndarray:
    """One row of feature values for each line."""
    rows = []
    for at, line in enumerate(lines):
        marker = MARKER.match(line)
        text = line[marker.end() :].strip() if marker else line.strip()
        ending = 0 if not text else 1 if text[-1] == "?" else 2
        before = 0 if at == 0 else 1 if not lines[at - 1].strip() else 2
        rows.append((MARKED[marker[1].lower()] if marker else 0, min(4, len(text).bit_length() // 2), ending, before))
    return np.array(rows, np.int64).reshape(-1, len(FEATURES))


@dataclass
class RoleModel:
    """Log-probabilities of the first state, of the next state, and of each feature's values in each state."""

    first: np.ndarray
    following: np.ndarray
    features: list[np.ndarray]

    def states(self, rows: np.ndarray) -> np.ndarray:
        """The likeliest states of a transcript's lines; among equals the one numbered lowest."""
        seen = sum(table[:, rows[:, at]] for at, table in enumerate(self.features)).T
        score, came = self.first + seen[0], np.zeros((len(rows), STATES), np.int8)
        for at in range(1, len(rows)):
            paths = score[:, None] + self.following
            came[at] = paths.argmax(axis=0)
            score = paths.max(axis=0) + seen[at]
        path = np.zeros(len(rows), np.int64)
        path[-1] = score.argmax()
        for at in range(len(rows) - 1, 0, -1):
            path[at - 1] = came[at, path[at]]
        return path


def state_of(role: str, begins: bool) -> int:
    return 2 * ROLES.index(role) + (not begins)


def fit_roles(labelled: DataFrame, transcript: str = "transcript", roles: str = "line_roles") -> RoleModel:
    """Count the model from transcripts whose lines are labelled.

    ``roles`` is an array with one entry for each line: a role, with ``+`` behind
    it where a turn begins. Rows with another number of entries are left out,
    and so are single lines with another role or none. Tasks send their counts only, a table of fixed size.
    Every count starts at one, so an empty table gives a uniform model.
    """
    states = {f"{role}{mark}": state_of(role, bool(mark)) for role in ROLES for mark in ("", "+")}
    sizes = [STATES, STATES * STATES, *(STATES * values for values in FEATURES)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [np.zeros(size, np.int64) for size in sizes]
        for batch in batches:
            for value, names in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                lines = value.decode("utf-8", "replace").split("\n")
                path = np.array([states.get(name, -1) for name in names or ()], np.int64)
                if len(path) != len(lines):
                    continue
                known = path >= 0
                tables[0][path[:1][known[:1]]] += 1
                tables[1] += np.bincount((path[:-1] * STATES + path[1:])[known[:-1] & known[1:]], minlength=sizes[1])
                for table, values, column in zip(tables[2:], FEATURES, line_features(lines).T):
                    table += np.bincount((path * values + column)[known], minlength=len(table))
        flat = np.concatenate(tables)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], names=["cell", "count"])

    partial = labelled.select(utf8(transcript), F.col(f"`{roles}`")).mapInArrow(count, "cell long, count long")
    totals = np.ones(sum(sizes))
    for row in partial.groupBy("cell").agg(F.sum("count").alias("count")).collect():
        totals[row["cell"]] += row["count"]
    first, following, *features = np.split(totals, np.cumsum(sizes)[:-1])
    share = lambda table: np.log(table / table.sum(axis=-1, keepdims=True))
    return RoleModel(share(first), share(following.reshape(STATES, STATES)), [share(table.reshape(STATES, -1)) for table in features])


def transcript_turns(model: RoleModel, transcript: str) -> list[tuple[str, str]]:
    """Roles and texts of a transcript's turns; speaker markers and empty turns are left out."""
    if not transcript.strip():
        return []
    lines = transcript.split("\n")
    turns: list[tuple[str, list[str]]] = []
    for line, state in zip(lines, model.states(line_features(lines)).tolist()):
        role, begins = ROLES[state // 2], state % 2 == 0
        if begins or not turns or turns[-1][0] != role:
            marker = MARKER.match(line)
            turns.append((role, [line[marker.end() :] if marker else line]))
        else:
            turns[-1][1].append(line)
    return [(role, text) for role, parts in turns if (text := "\n".join(parts).strip())]


def parse_transcripts(transcripts: DataFrame, model: RoleModel, transcript: str = "transcript") -> DataFrame:
    """``transcripts`` with ``turns`` (role and text of each) and ``chat``, the turns in canonical form.

    In the canonical form a turn is ``<|role|>``, a line feed, its text, and
    ``<|end|>`` with a line feed. A null or blank transcript has no turns and an
    empty chat. Other columns pass through; those named ``turns`` or ``chat``
    are replaced.
    """
    kind = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))

    def parse(values: pa.Array) -> list[pa.Array]:
        parsed = [transcript_turns(model, value.decode("utf-8", "replace")) for value in values.to_pylist()]
        chats = ["".join(f"<|{role}|>\n{text}<|end|>\n" for role, text in turns) for turns in parsed]
        return [pa.array([[{"role": role, "text": text} for role, text in turns] for turns in parsed], kind), pa.array(chats, pa.string())]

    return with_computed(transcripts, transcript, parse, "turns array<struct<role: string, text: string>>, chat string")
