"""Licence notices found by templates with optional and replaceable regions.

``[words]`` in a template may be left out, ``{n}`` stands for one to ``n`` words
of any kind, and all other words are mandatory. A template becomes an automaton
over words; a text matches where every mandatory word stands in its place.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from pitchspark.llm.batches import with_computed

#: A-Z in lower case; digits, letters and all bytes of other characters belong to words, the rest separates them.
WORD_BYTES = bytes(
    byte + 32 if 0x41 <= byte <= 0x5A else byte if 0x30 <= byte <= 0x39 or 0x61 <= byte <= 0x7A or byte >= 0x80 else 0x20
    for byte in range(256)
)

#: Single phrases that point to a licence wherever they stand.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

#: Notices with their usual variants. Where two templates share a start, both are reported.
NOTICES = {
    "apache-2.0": "licensed under the apache license version 2 0 [the license]",
    "mit": "[this {4} is] released under the [terms of the] mit license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "gpl-notice": "[this {4} is] licensed under the [terms of the] gnu [lesser] general public license [version {1}]",
    "cc-by-notice": "licensed under [a] [creative commons] cc by {3}",
    "cc-by-nc": "licensed under [a] [creative commons] cc by nc [{1} 0]",
    "copyright": "copyright [c] {8} all rights reserved",
}


@dataclass(frozen=True)
class Template:
    """States are numbered; ``steps[s]`` is the word (None: any) that leads to state s + 1, ``skips[s]`` the states reached without one."""

    label: str
    steps: tuple[bytes | None, ...]
    skips: tuple[tuple[int, ...], ...]
    firsts: frozenset[bytes]
    required: tuple[bytes, ...]


def compile_template(label: str, markup: str) -> Template:
    steps: list[bytes | None] = []
    skips: dict[int, list[int]] = {}
    runs: list[list[str]] = [[]]
    opened: list[int] = []
    for part in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", markup):
        if part == "[":
            opened.append(len(steps))
            runs.append([])
        elif part == "]":
            skips.setdefault(opened.pop(), []).append(len(steps))
            runs.append([])
        elif part[0] == "{":
            start, count = len(steps), int(part[1:-1])
            steps.extend([None] * count)
            for state in range(start + 1, start + count):
                skips.setdefault(state, []).append(start + count)
            runs.append([])
        else:
            steps.append(part.encode())
            if not opened:
                runs[-1].append(part)
    if opened or not any(runs):
        raise ValueError(f"template {label!r} needs closed regions and a mandatory word")
    template = Template(label, tuple(steps), tuple(tuple(skips.get(s, ())) for s in range(len(steps) + 1)), frozenset(), ())
    starts = [template.steps[state] for state in reach(template, {0}) if state < len(steps)]
    if None in starts:
        raise ValueError(f"template {label!r} must not start with a replaceable region")
    required = tuple(f" {' '.join(run)} ".encode() for run in runs if run)
    return Template(label, template.steps, template.skips, frozenset(starts), required)


def reach(template: Template, states: set[int]) -> set[int]:
    """``states`` and all states that can be reached from them without a word."""
    reached, waiting = set(states), list(states)
    while waiting:
        for state in template.skips[waiting.pop()]:
            if state not in reached:
                reached.add(state)
                waiting.append(state)
    return reached


def match_end(template: Template, words: list[bytes], start: int) -> int | None:
    """Behind the last word of the longest match that begins at ``start``."""
    final, longest, at = len(template.steps), None, start
    states = reach(template, {0})
    while states:
        if final in states:
            longest = at
        if at == len(words):
            break
        word = words[at]
        states = reach(template, {s + 1 for s in states if s < final and template.steps[s] in (None, word)})
        at += 1
    return longest


def find_in_text(templates: list[Template], text: bytes) -> tuple[int, list[tuple[str, int, int]]]:
    """The number of words and every match, as label, first word and the word behind the last."""
    words = text.translate(WORD_BYTES).split()
    joined = b" " + b" ".join(words) + b" "
    found = []
    for template in templates:
        if all(run in joined for run in template.required):
            for start, word in enumerate(words):
                if word in template.firsts and (end := match_end(template, words, start)) is not None:
                    found.append((template.label, start, end))
    return len(words), found


def find_notices(docs: DataFrame, templates: dict[str, str], text: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``notices``: every place in the whole text where a template matches.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case. ``notices`` has the label, the number of the first word (from 0)
    and of the word behind the last; a template gives its longest match at each
    start. A null or empty text has no words and no notices. Other columns pass
    through; those named ``n_words`` or ``notices`` are replaced.
    """
    compiled = [compile_template(label, markup) for label, markup in templates.items()]

    def scan(texts: pa.Array) -> list[pa.Array]:
        results = [find_in_text(compiled, value) for value in texts.to_pylist()]
        rows = [[{"label": label, "first": first, "end": end} for label, first, end in found] for _, found in results]
        kind = pa.list_(pa.struct({"label": pa.string(), "first": pa.int64(), "end": pa.int64()}))
        return [pa.array([count for count, _ in results], pa.int64()), pa.array(rows, kind)]

    return with_computed(docs, text, scan, "n_words long, notices array<struct<label: string, first: long, end: long>>")
