"""License notices in texts, found by templates with optional and replaceable parts."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from encore.llm.texts import per_text, plain_words

#: Short phrases that name a license, with its label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

GNU = {
    "general": {"gpl-2": "2", "gpl-3": "3"},
    "library general": {"lgpl-2": "2"},
    "lesser general": {"lgpl-2.1": "2 1", "lgpl-3": "3"},
    "affero general": {"agpl-3": "3"},
}
CREATIVE_COMMONS = {
    "cc-by": ["attribution", "by"],
    "cc-by-sa": ["attribution sharealike", "attribution share alike", "by sa"],
    "cc-by-nd": ["attribution noderivatives", "attribution noderivs", "attribution no derivative works", "by nd"],
}
BSD = """redistribution and use in source and binary forms with or without modification are permitted provided that the
    following conditions are met [[1]] redistributions of source code must retain the above copyright notice this list of
    conditions and the following disclaimer [[2]] redistributions in binary form must reproduce the above copyright notice
    this list of conditions and the following disclaimer in the documentation and or other materials provided with the
    distribution"""

#: Wording of license notices, with its label. Text in [[ ]] may be left out, and <<n>> stands for up to n words of any kind.
TEMPLATES = [
    ("mit", "released under the [[terms of the]] mit license"),
    ("mit", "licensed under the [[terms of the]] mit license"),
    (
        "mit",
        """permission is hereby granted free of charge to any person obtaining a copy of this software and associated
        documentation files the software to deal in the software without restriction including without limitation the
        rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit
        persons to whom the software is furnished to do so subject to the following conditions the above copyright notice
        and this permission notice [[including the next paragraph]] shall be included in all copies or substantial
        portions of the software""",
    ),
    ("apache-2", "licensed under the apache license version 2 [[0]]"),
    ("cc-by-nc", "licensed under [[a]] [[the]] cc by nc [[sa]] [[nd]] 4 0"),
    ("cc-by-nc", "licensed under [[a]] [[the]] creative commons attribution noncommercial <<4>> license"),
    *(
        (label, f"under the [[terms of the]] gnu {kind} public license [[as published by the free software foundation]] [[either]] version {version}")
        for kind, versions in GNU.items()
        for label, version in versions.items()
    ),
    ("mpl-2", "subject to the terms of the mozilla public license <<1>> 2 0"),
    ("mpl-1.1", "subject to the mozilla public license version 1 1"),
    ("bsd-2", BSD + " this software is provided by"),
    ("bsd-3", BSD + " [[3]] neither the name of <<12>> may be used to endorse or promote products derived from this software"),
    ("bsd-3", BSD + " [[3]] neither the name of <<12>> nor the names of <<4>> contributors may be used to endorse or promote products"),
    ("bsd-4", BSD + " [[3]] all advertising materials mentioning features or use of this software must display the following"),
    ("bsd", "governed by a bsd style license"),
    *((f"bsd-{n}", f"licensed under the [[terms of the]] bsd {n} clause [[simplified]] [[new]] license") for n in (2, 3)),
    *(
        (label, f"licensed under [[a]] [[the]] {'cc' if name.startswith('by') else 'creative commons'} {name} {version}")
        for label, names in CREATIVE_COMMONS.items()
        for name in names
        for version in ("4 0", "3 0", "2 5", "2 0")
    ),
    ("cc0", "to the extent possible under law <<12>> waived all copyright and related or neighboring rights to"),
    ("epl-2", "under the terms of the eclipse public license <<1>> 2 0"),
    ("epl-1", "under the terms of the eclipse public license v1 0"),
    ("bsl-1", "distributed under the boost software license version 1 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    (
        "zlib",
        """permission is granted to anyone to use this software for any purpose including commercial applications and to
        alter it and redistribute it freely subject to the following restrictions""",
    ),
    (
        "isc",
        """permission to use copy modify and or distribute this software for any purpose with or without fee is hereby
        granted provided that the above copyright notice and this permission notice appear in all copies""",
    ),
]


@dataclass
class Automaton:
    """A template as an automaton over words: states are positions in its wording."""

    label: str
    wording: str
    moves: list[tuple[bytes | None, int]] = field(default_factory=list)
    skips: dict[int, int] = field(default_factory=dict)
    mandatory: set[bytes] = field(default_factory=set)

    def __post_init__(self) -> None:
        opened = None
        for part in re.findall(r"\[\[|\]\]|<<\d+>>|\w+", self.wording):
            here = len(self.moves)
            if part == "[[":
                opened = here
            elif part == "]]":
                self.skips[opened], opened = here, None
            elif part.startswith("<<"):
                count = int(part.strip("<>"))
                self.moves += [(None, here + k + 1) for k in range(count)]
                self.skips |= {here + k: here + k + 1 for k in range(count)}
            else:
                self.moves.append((part.encode(), here + 1))
                if opened is None:
                    self.mandatory.add(part.encode())

    def _reach(self, state: int) -> list[int]:
        reached = [state]
        while (state := self.skips.get(state, -1)) >= 0:
            reached.append(state)
        return reached

    def accepts(self, words: list[bytes]) -> bool:
        """Whether the wording stands anywhere in the words; one pass, with as many states as the template has words."""
        start, final, active = self._reach(0), len(self.moves), set()
        for word in words:
            moved = {self.moves[s][1] for s in active.union(start) if self.moves[s][0] in (word, None)}
            active = {r for s in moved for r in self._reach(s)}
            if final in active:
                return True
        return False


class LicenseFinder:
    def __init__(self, phrases: dict[str, str], templates: list[tuple[str, str]]):
        self.phrases = [(phrase.encode().split(), label) for phrase, label in phrases.items()]
        self.automata = [Automaton(label, wording) for label, wording in templates]

    def __call__(self, text: bytes) -> tuple:
        words = plain_words(text)
        there = set(words)
        starts, base = [], set()
        for phrase, label in self.phrases:
            if there.issuperset(phrase):
                size = len(phrase)
                found = [i for i, w in enumerate(words) if w == phrase[0] and words[i : i + size] == phrase]
                starts += found
                base |= {label} if found else set()
        matched = {a.label for a in self.automata if there >= a.mandatory and a.accepts(words)}
        joined = lambda labels: ",".join(sorted(labels))
        first, last = (min(starts), max(starts)) if starts else (None, None)
        return len(words), len(starts), first, last, joined(base), joined(base | matched), 1.0 if matched else 0.5 if base else 0.0


def license_labels(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    templates: list[tuple[str, str]] = TEMPLATES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Rows ``(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score)``, one per input row.

    Words are runs of digits, letters and characters beyond ASCII. ``n_base`` counts the
    places where a phrase's words stand in a row, and ``first_word`` and ``last_word``
    are the smallest and largest of those places (null without one). ``labels`` also has
    those of all templates whose mandatory wording stands in the text word for word.
    ``score`` is 1 if a template matched, 0.5 if only a phrase did, else 0. Null and
    empty texts have no words and no labels.
    """

    def prepare():
        find = LicenseFinder(phrases, templates)
        return lambda texts: list(zip(*map(find, texts)))

    columns = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return per_text(docs, columns, prepare, id_col, text_col)
