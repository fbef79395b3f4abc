"""Chat transcripts to turns: a hidden Markov model finds who speaks in every line.

States are the opening and the further lines of each role. A line shows which kind of speaker
marker it begins with, whether it asks something, and how long it is. The model starts from
plain expectations and is fitted to the transcripts themselves: all are decoded, Spark counts
what the decoded lines show, and the counts become the next model. The best path of roles
(Viterbi) gives the turns, which are then written in one canonical form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Speaker names that open a turn, by role. Any other name before a colon says little.
MARKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "question", "q", "customer", "prompter", "me"),
    "assistant": ("assistant", "ai", "bot", "answer", "a", "agent", "response", "model"),
}
_MARKER = re.compile(r"\s{0,8}(?:[#>*\[<(|]{1,4}\s?)?([A-Za-z]{1,12})(?:[\]>)|*]{1,4}\s?:?|\s?:)(?:\s|$)")
_ROLE_OF = {name: i for i, role in enumerate(ROLES) for name in MARKERS[role]}
#: What a line shows: its marker (3: none), a question or not, and short, middling or long.
MARKS, ASKS, SIZES = 4, 2, 3
FIT_ROUNDS = 2


@dataclass
class RoleModel:
    """Log probabilities. State ``2 * role`` opens a turn, ``2 * role + 1`` goes on with it."""

    start: np.ndarray
    move: np.ndarray
    mark: np.ndarray
    ask: np.ndarray
    size: np.ndarray


def _logs(counts: np.ndarray) -> np.ndarray:
    return np.log(counts / counts.sum(axis=-1, keepdims=True))


def expected_model() -> RoleModel:
    """What is plausible before any transcript is seen: openings mostly carry their role's marker."""
    mark, move = np.full((6, MARKS), 0.02), np.full((6, 6), 0.01)
    for role in range(3):
        mark[2 * role, role], mark[2 * role, 3], mark[2 * role + 1, 3] = 0.8, 0.16, 0.98
        for state in (2 * role, 2 * role + 1):
            move[state, 2 * role + 1] = 0.5
            move[state, 4 if role < 2 and role else 2] = 0.45
    mark[1::2, :3] = 0.002
    ask = np.array([[0.9, 0.1], [0.9, 0.1], [0.6, 0.4], [0.7, 0.3], [0.9, 0.1], [0.9, 0.1]])
    return RoleModel(_logs(np.array([0.3, 1e-4, 0.6, 1e-4, 0.1, 1e-4])), _logs(move), _logs(mark), _logs(ask), _logs(np.ones((6, SIZES))))


def line_marks(line: str) -> tuple[int, int, int, int]:
    """Marker, question and size of a line, and where its text begins after the marker."""
    found = _MARKER.match(line)
    role = _ROLE_OF.get(found[1].lower(), 3) if found else 3
    return role, int(line.rstrip().endswith("?")), int(len(line) > 40) + int(len(line) > 200), found.end() if role < 3 else 0


def best_roles(marks: np.ndarray, model: RoleModel) -> np.ndarray:
    """The likeliest state of every line."""
    shown = model.mark[:, marks[:, 0]] + model.ask[:, marks[:, 1]] + model.size[:, marks[:, 2]]
    score, back = model.start + shown[:, 0], np.zeros((len(marks), 6), np.int8)
    for i in range(1, len(marks)):
        ways = score[:, None] + model.move
        back[i] = ways.argmax(axis=0)
        score = ways.max(axis=0) + shown[:, i]
    path = np.zeros(len(marks), int)
    path[-1] = score.argmax()
    for i in range(len(marks) - 1, 0, -1):
        path[i - 1] = back[i, path[i]]
    return path


def _lines(text: str | None) -> list[str]:
    return [line for line in (text or "").split("\n") if line.strip()]


def _count_paths(model: RoleModel):
    """How often each state follows another and what its lines show, summed over a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((6, 1 + 6 + MARKS + ASKS + SIZES), np.int64)
        for batch in batches:
            for text in batch.column(0):
                if not (lines := _lines(text.as_py())):
                    continue
                marks = np.array([line_marks(line)[:3] for line in lines])
                path = best_roles(marks, model)
                totals[path[0], 0] += 1
                np.add.at(totals, (path[:-1], 1 + path[1:]), 1)
                for column, offset in enumerate((7, 7 + MARKS, 7 + MARKS + ASKS)):
                    np.add.at(totals, (path, offset + marks[:, column]), 1)
        state, what = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(state), pa.array(what), pa.array(totals[state, what])], ["state", "what", "n"])

    return run


def fit_roles(transcripts: DataFrame, text_col: str = "text", rounds: int = FIT_ROUNDS) -> RoleModel:
    """Fit the model to all transcripts by decoding and counting, starting from ``expected_model``."""
    model = expected_model()
    for _ in range(rounds):
        counted = transcripts.select(text_col).mapInArrow(_count_paths(model), "state long, what long, n long").groupBy("state", "what").agg(F.sum("n")).collect()
        totals = np.zeros((6, 7 + MARKS + ASKS + SIZES))
        for state, what, n in counted:
            totals[state, what] = n

        def blend(part: np.ndarray, before: np.ndarray) -> np.ndarray:
            return _logs(part + 100 * np.exp(before))  # what was expected weighs as much as 100 lines

        cuts = np.split(totals, [1, 7, 7 + MARKS, 7 + MARKS + ASKS], axis=1)
        first = expected_model()
        model = RoleModel(blend(cuts[0][:, 0], first.start), *(blend(c, b) for c, b in zip(cuts[1:], (first.move, first.mark, first.ask, first.size), strict=True)))
    return model


def _turns(model: RoleModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, turns, roles, texts = [], [], [], []
            for row, text in enumerate(batch.column(1)):
                if not (lines := _lines(text.as_py())):
                    continue
                marks = np.array([line_marks(line) for line in lines])
                path = best_roles(marks, model)
                opens = np.flatnonzero((path % 2 == 0) | np.append(True, path[1:] // 2 != path[:-1] // 2))
                for turn, (a, b) in enumerate(zip(opens, np.append(opens[1:], len(lines)), strict=True)):
                    said = [lines[a][marks[a, 3] :], *lines[a + 1 : b]]
                    ids.append(row)
                    turns.append(turn)
                    roles.append(ROLES[path[a] // 2])
                    texts.append("\n".join(said).strip())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(ids, pa.int64())), pa.array(turns, pa.int32()), pa.array(roles, pa.string()), pa.array(texts, pa.string())], ["id", "turn", "role", "text"])

    return run


def parse_transcripts(transcripts: DataFrame, model: RoleModel | None = None, id_col: str = "conv_id", text_col: str = "text") -> DataFrame:
    """The turns of every whole transcript: the id, ``turn`` from 0, ``role``, ``text`` and ``rendered``.

    ``rendered`` is the turn in canonical form, ``<|role|>``, a line break and the text. Without
    a model, one is fitted to the transcripts. Blank lines are left out; a null, empty or blank
    transcript has no turn. Rows that repeat an id are parsed each for itself. Other columns are
    ignored, whatever their names.
    """
    model = model or fit_roles(transcripts, text_col)
    id_type = transcripts.schema[id_col].dataType.simpleString()
    rows = transcripts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    turns = rows.mapInArrow(_turns(model), f"id {id_type}, turn int, role string, text string")
    return turns.withColumn("rendered", F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text")).withColumnRenamed("id", id_col)
