"""Chat transcripts: a hidden Markov model recovers who speaks, then turns are rendered.

Every line of a transcript is in one of two states per role: it opens a turn or
continues one.  The model sees features of the line only: the speaker marker it may
begin with, whether a blank line stands before it, its length and its last character.
Viterbi decoding then weighs markers against the usual order of turns, so turns
without a marker, or with an ambiguous one, still get a role.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One to three words of any script before a colon or closing bracket, as in "Speaker 1:".
MARKER = r"^[^\w\s]{0,3}(\w{1,15}(?:[.'-]? ?\w{1,15}){0,2})[^\w\s]{0,2}[:>\])][^\w\s]{0,2}(?:\s|$)"
FILLED = r"(?U)\S"
MOST_MARKERS = 200
#: A word names a role's speaker if at least this share of the role's turns begins with it.
SPEAKER_SHARE = 0.01
OPENS, CONTINUES = "opens", "continues"


def line_features(line: str, after_blank: bool, markers: set[str]) -> tuple[str, ...]:
    """What the model sees of a line; markers that are not in the list count as rare."""
    found = re.match(MARKER, line)
    marker = found[1].lower() if found else ""
    marker = marker if not marker or marker in markers else "(rare)"
    size = min(3, len(line) // 60)
    return f"marker {marker}", f"blank {after_blank}", f"size {size} {line.rstrip()[-1:] in '.?!'}"


@dataclass
class LineModel:
    """Log-probabilities of the first state, of the next state and of every feature.

    ``speakers`` has the markers that name the speaker, by role.
    """

    states: list[tuple[str, str]]
    first: np.ndarray
    then: np.ndarray
    emits: dict[str, np.ndarray]
    markers: set[str]
    speakers: dict[str, set[str]]

    def without_marker(self, role: str, line: str) -> str:
        """The line without its marker, if that names the role; other words stay."""
        found = re.match(MARKER, line)
        named = found and found[1].lower() in self.speakers.get(role, ())
        return line[found.end() :] if named else line

    def decode(self, lines: list[str]) -> list[tuple[str, str]]:
        """The most probable states of the lines (Viterbi); blank lines are skipped."""
        best, back, blank = None, [], False
        kept = []
        for line in lines:
            if not line.strip():
                blank = True
                continue
            seen = sum(self.emits.get(f, 0.0) for f in line_features(line, blank, self.markers))
            if best is None:
                best = self.first + seen
            else:
                paths = best[:, None] + self.then
                back.append(paths.argmax(axis=0))
                best = paths.max(axis=0) + seen
            kept.append(line)
            blank = False
        if best is None:
            return []
        state = [int(best.argmax())]
        for step in reversed(back):
            state.append(int(step[state[-1]]))
        return [self.states[s] for s in reversed(state)]


def fit_line_model(lines: DataFrame) -> LineModel:
    """Count states and features over labelled lines, with one added to every count.

    ``lines`` has ``before`` (the role and part of the line before, or null), ``role``,
    ``part`` (opens or continues), ``line`` and ``after_blank``.  What reaches the driver
    is bounded by the roles and by the 200 most frequent markers.
    """
    marker = F.lower(F.regexp_extract("line", "(?U)" + MARKER, 1))
    top = lines.groupBy(marker.alias("m")).count().orderBy(F.desc("count"), "m").limit(MOST_MARKERS)
    markers = {r.m for r in top.collect()} - {""}

    @F.pandas_udf("array<string>")
    def features(line, after_blank):
        import pandas as pd

        return pd.Series([list(line_features(*x, markers)) for x in zip(line, after_blank)])

    state = F.struct("role", "part")
    steps = lines.groupBy("before", state.alias("state")).count().collect()
    seen = (
        lines.select(state.alias("state"), F.explode(features("line", "after_blank")).alias("feature"))
        .groupBy("state", "feature")
        .count()
        .collect()
    )
    states = sorted({tuple(r.state) for r in steps})
    at = {s: i for i, s in enumerate(states)}
    first, then = np.ones(len(states)), np.ones((len(states), len(states)))
    for r in steps:
        if r.before is None:
            first[at[tuple(r.state)]] += r["count"]
        elif tuple(r.before) in at:
            then[at[tuple(r.before)], at[tuple(r.state)]] += r["count"]
    emits: dict[str, np.ndarray] = {}
    for r in seen:
        emits.setdefault(r.feature, np.ones(len(states)))[at[tuple(r.state)]] += r["count"]
    opened = {r.state.role: {} for r in seen}
    for r in seen:
        if r.state.part == OPENS and r.feature.startswith("marker "):
            opened[r.state.role][r.feature.removeprefix("marker ")] = r["count"]
    speakers = {
        role: {m for m, n in counts.items() if m in markers and n >= SPEAKER_SHARE * sum(counts.values())}
        for role, counts in opened.items()
    }
    totals = sum(v for k, v in emits.items() if k.startswith("blank")) if emits else 1.0
    emits = {k: np.log(v / totals) for k, v in emits.items()}
    first, then = np.log(first / max(1, first.sum())), np.log(then / then.sum(axis=1, keepdims=True))
    return LineModel(states, first, then, emits, markers, speakers)


def parse_transcripts(transcripts: DataFrame, model: LineModel) -> DataFrame:
    """Replace ``text`` by ``turns``, an array of (role, text), in order.

    Markers that name the speaker are removed from lines that open a turn.  Blank lines
    within a turn stay, those between turns go.  A null or blank text has no turns; all
    other columns and all rows stay.
    """
    # Only plain values are broadcast, so executors need not have this package installed.
    shared = transcripts.sparkSession.sparkContext.broadcast(vars(model))

    def turns_of(text: str | None, model: LineModel) -> list[dict]:
        lines = (text or "").split("\n")
        states, turns, blank = iter(model.decode(lines)), [], []
        for line in lines:
            if not line.strip():
                blank.append(line)
                continue
            role, part = next(states)
            if part == OPENS or not turns:
                turns.append({"role": role, "text": model.without_marker(role, line)})
            else:
                turns[-1]["text"] += "\n" + "\n".join([*blank, line])
            blank = []
        return turns

    @F.arrow_udf("array<struct<role:string,text:string>>")
    def parsed(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        model = LineModel(**shared.value)
        return pa.array([turns_of(t.as_py(), model) for t in texts], kind)

    others = [F.col(f"`{c}`") for c in transcripts.columns if c not in ("text", "turns")]
    return transcripts.select(*others, parsed("text").alias("turns"))


def rendered(turns: Column) -> Column:
    """The canonical chat text: role tag, text and end tag of every turn."""
    parts = F.transform(turns, lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("<|end|>\n")))
    return F.array_join(parts, "")


def chats_of(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with all its ``turns``, an array of (turn, role, text) in order.

    Repeated turns stay; a null role counts as "user", a null text as an empty one.
    """
    role, text = F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    return turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", role, text))).alias("turns"))


def labelled_lines(chats: DataFrame) -> DataFrame:
    """Every line that is not blank with its true role, as ``fit_line_model`` takes them.

    A blank line stands before a line if the turn has one there, or between two turns.
    """

    def lines_of(turn: Column, place: Column) -> Column:
        texts = F.split(turn["text"], "\n")
        pairs = F.zip_with(texts, F.concat(F.array(F.lit(None).cast("string")), texts), lambda line, above: F.struct(
            line.alias("line"), F.coalesce(~above.rlike(FILLED), place > 0).alias("after_blank")))
        return F.transform(F.filter(pairs, lambda x: x["line"].rlike(FILLED)), lambda x, at: F.struct(
            turn["role"].alias("role"), F.when(at == 0, OPENS).otherwise(CONTINUES).alias("part"),
            x["line"].alias("line"), x["after_blank"].alias("after_blank")))

    lines = chats.select(F.flatten(F.transform("turns", lines_of)).alias("lines"))
    state = F.transform("lines", lambda x: F.struct(x["role"].alias("role"), x["part"].alias("part")))
    before = F.concat(F.array(F.lit(None).cast("struct<role:string,part:string>")), state)
    together = F.zip_with("lines", before, lambda line, above: F.struct(line.alias("of"), above.alias("before")))
    return lines.select(F.inline(together)).where("of is not null").select("before", "of.*")


def recovered_chats(turns: DataFrame) -> DataFrame:
    """Tell the turns of every conversation from its plain text, and render them.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; the roles are used to fit
    the model and to report ``true_roles``, never to parse.  Returns one row per
    conversation of any length: ``conv_id``, ``n_turns``, ``roles``, ``true_roles`` and
    ``rendered``.  An empty table gives no rows.
    """
    chats = chats_of(turns)
    model = fit_line_model(labelled_lines(chats))
    texts = chats.select("conv_id", F.array_join("turns.text", "\n\n").alias("text"), F.array_join("turns.role", ",").alias("true_roles"))
    return parse_transcripts(texts, model).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join("turns.role", ",").alias("roles"),
        "true_roles",
        rendered(F.col("turns")).alias("rendered"),
    )
