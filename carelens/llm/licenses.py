"""Licence texts by matching their templates.

A template is the licence's wording with two kinds of markup: ``[[...]]`` is
optional, and ``{{n}}`` stands for up to n words that may be replaced, such as a
name or a year. Templates are compiled to automata over words; a text matches
where all mandatory words stand exactly and in order. Words are compared in
lower case, without punctuation.

The folder ``license_texts`` holds the whole wording of common licences, one
template per label. A text that adds, drops or changes a condition is refused
there, though it may still get the label of its opening grant.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from importlib import resources

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# labels and templates of the phrases that name a licence, and of short notices and opening grants
PHRASES = {
    "mit": "under the MIT license",
    "apache-2": "Apache license version 2",
    "cc-by-nc": "CC BY NC",
}
NOTICES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of {{6}} "
                 "[[and associated documentation files]] (the \"{{3}}\"), to deal in [[the]] {{3}} without restriction",
    "apache-2-notice": "Licensed under the Apache License, Version 2.0 [[(the \"License\")]]",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "[[provided that the following conditions are met]]",
    "mpl-2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "gpl": "under the [[terms of the]] GNU [[Lesser]] [[Affero]] General Public License [[as published by {{6}}]], "
           "[[either]] version {{1}}",
    "cc-by": "[[Creative Commons]] CC BY [[NC]] [[SA]] [[ND]] 4.0",
    "mit-notice": "[[Released]] under the [[terms of the]] MIT License",
    "all-rights-reserved": "Copyright [[(c)]] {{8}} All rights reserved",
}

_KEEP = bytes(b if chr(b).isalnum() and b < 128 or b >= 128 else 32 for b in range(256)).lower()

_SIGNS = re.compile("|".join("“”„‘’–—•…©\u00a0").encode())


def license_texts() -> dict[str, str]:
    """Label and template of every licence whose whole wording is known."""
    files = resources.files(__package__).joinpath("license_texts").iterdir()
    return {f.name[:-4]: f.read_text("utf-8") for f in sorted(files, key=lambda f: f.name) if f.name.endswith(".txt")}


def normal_words(text: str) -> bytes:
    """The text's words in lower case (A-Z), each followed by one space."""
    words = text.encode("utf-8", "surrogatepass").translate(_KEEP).split()
    return b" ".join(words) + b" " if words else b""


def without_signs(words: bytes) -> bytes:
    """``words`` without typographic quotes, dashes and bullets, which are no part of a licence's wording."""
    return b" ".join(_SIGNS.sub(b" ", words).split()) + b" " if _SIGNS.search(words) else words


@dataclass(frozen=True)
class Template:
    """A compiled template: an automaton over words, and the mandatory words that a text must have at all."""

    label: str
    automaton: re.Pattern
    needed: tuple[bytes, ...]
    fixed: int


def compile_template(label: str, markup: str) -> Template:
    parts, needed = [], []
    for option, gap, plain in re.findall(r"\[\[(.*?)\]\]|\{\{(\d+)\}\}|((?:(?!\[\[|\{\{).)+)", markup, re.DOTALL):
        if gap:
            parts.append(rb"(?:[^ ]+ ){0,%d}?" % int(gap))
        elif option:
            inner = re.split(r"\{\{(\d+)\}\}", option)
            words = [re.escape(normal_words(x)) if k % 2 == 0 else rb"(?:[^ ]+ ){0,%d}?" % int(x) for k, x in enumerate(inner)]
            parts.append(b"(?:" + b"".join(words) + b")?")
        else:
            words = normal_words(plain)
            parts.append(re.escape(words))
            needed += words.split()
    by_length = sorted(dict.fromkeys(needed), key=lambda w: -len(w))
    return Template(label, re.compile(rb"(?:(?<= )|^)" + b"".join(parts)), tuple(by_length), len(needed))


def template_places(words: bytes, template: Template) -> list[tuple[int, int]]:
    """Byte ranges of ``words`` that the template accepts, leftmost first, without overlap."""
    if not all(w in words for w in template.needed):
        return []
    return [m.span() for m in template.automaton.finditer(words)]


def word_numbers(words: bytes, places: list[tuple[int, int]]) -> list[int]:
    """Number of the first word of each place, counted along with the places."""
    numbers, counted, n = [], 0, 0
    for start, _ in places:
        n += words.count(b" ", counted, start)
        counted = start
        numbers.append(n)
    return numbers


def scan_licenses(text: str | None, phrases: list[Template], notices: list[Template]) -> dict:
    """Number of words, the places and labels of phrases, and the labels of notices.

    ``score`` rises with the mandatory words that were matched: 0 for none, 0.5
    for three, near 1 for a full text. Null and empty texts have no words.
    """
    words = normal_words(text) if text else b""
    out = {"n_words": words.count(b" "), "places": [], "phrase_labels": set(), "notice_labels": set()}
    fixed = 0
    for group, labels, within in ((phrases, "phrase_labels", words), (notices, "notice_labels", without_signs(words))):
        for template in group:
            if found := template_places(within, template):
                out[labels].add(template.label)
                fixed = max(fixed, template.fixed)
                if group is phrases:
                    out["places"] += word_numbers(words, found)
    out["places"].sort()
    out |= {k: sorted(out[k]) for k in ("phrase_labels", "notice_labels")}
    return out | {"score": fixed / (fixed + 3)}


def license_matches(text: Column, phrases: dict[str, str] = PHRASES, notices: dict[str, str] | None = None) -> Column:
    """Struct of what :func:`scan_licenses` finds in a text: ``places`` are the phrases' first words, from 0.

    ``notices`` are the short notices and all whole licence texts unless given.
    """
    notices = NOTICES | license_texts() if notices is None else notices
    compiled = [[compile_template(*t) for t in group.items()] for group in (phrases, notices)]

    @F.pandas_udf("n_words long, places array<long>, phrase_labels array<string>, notice_labels array<string>, score double")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = [scan_licenses(t, *compiled) for t in texts]
        return pd.DataFrame(rows, columns=["n_words", "places", "phrase_labels", "notice_labels", "score"])

    return scan(text)
