"""License scans: ordered signature rules behind a filter made of them, with overlaps settled by priority and containment."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache, reduce
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that are always reported, wherever their words stand in a row.
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: What may stand between two words.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"

#: Label: how the license is named, over lower-case words with one space between them.
NAMES = """
agpl-1.0: (?:gnu )?(?:affero general public license|agpl) (?:version |v ?)?1(?: 0)?
agpl-3.0: (?:gnu )?(?:affero general public license|agpl) (?:version |v ?)?3(?: 0)?
gpl-1.0: (?:gnu )?(?:general public license|gpl) (?:version |v ?)?1(?: 0)?
gpl-2.0: (?:gnu )?(?:general public license|gpl) (?:version |v ?)?2(?: 0)?
gpl-3.0: (?:gnu )?(?:general public license|gpl) (?:version |v ?)?3(?: 0)?
lgpl-2.0: (?:gnu )?(?:library general public license|lgpl) (?:version |v ?)?2(?: 0)?
lgpl-2.1: (?:gnu )?(?:lesser general public license|lgpl) (?:version |v ?)?2 1
lgpl-3.0: (?:gnu )?(?:lesser general public license|lgpl) (?:version |v ?)?3(?: 0)?
gfdl-1.2: (?:gnu )?(?:free documentation license|gfdl|fdl) (?:version |v ?)?1 2
gfdl-1.3: (?:gnu )?(?:free documentation license|gfdl|fdl) (?:version |v ?)?1 3
apache-1.0: apache (?:software )?(?:license )?(?:version |v ?)?1 0
apache-1.1: apache (?:software )?(?:license )?(?:version |v ?)?1 1
apache-2.0: apache (?:software )?(?:license )?(?:version |v ?)?2(?: 0)?
mit: (?:mit|expat)(?: x11)?(?: license| licence)?
mit-0: mit (?:no attribution|0)
bsd-0-clause: (?:0 clause bsd|0bsd|bsd zero clause)
bsd-2-clause: (?:(?:simplified|2 clause|two clause|freebsd) bsd|bsd 2 clause)
bsd-3-clause: (?:(?:new|revised|modified|3 clause|three clause) bsd|bsd 3 clause)
bsd-4-clause: (?:(?:original|4 clause|four clause) bsd|bsd 4 clause)
isc: isc(?: license| licence)?
mpl-1.0: (?:mozilla public license|mpl) (?:version |v ?)?1 0
mpl-1.1: (?:mozilla public license|mpl) (?:version |v ?)?1 1
mpl-2.0: (?:mozilla public license|mpl) (?:version |v ?)?2(?: 0)?
epl-1.0: (?:eclipse public license|epl) (?:version |v ?)?1(?: 0)?
epl-2.0: (?:eclipse public license|epl) (?:version |v ?)?2(?: 0)?
edl-1.0: (?:eclipse distribution license|edl) (?:version |v ?)?1(?: 0)?
cddl-1.0: (?:common development and distribution license|cddl) (?:version |v ?)?1 0
cddl-1.1: (?:common development and distribution license|cddl) (?:version |v ?)?1 1
cpl-1.0: (?:common public license|cpl) (?:version |v ?)?1(?: 0)?
ipl-1.0: ibm public license (?:version |v ?)?1(?: 0)?
eupl-1.1: (?:european union public licen[cs]e|eupl) (?:version |v ?)?1 1
eupl-1.2: (?:european union public licen[cs]e|eupl) (?:version |v ?)?1 2
artistic-1.0: artistic license (?:version |v ?)?1(?: 0)?
artistic-2.0: artistic license (?:version |v ?)?2(?: 0)?
boost-1.0: (?:boost software license|bsl) (?:version |v ?)?1 0
business-source-1.1: (?:business source license|busl) (?:version |v ?)?1 1
elastic-2.0: elastic license (?:version |v ?)?2(?: 0)?
sspl-1.0: (?:server side public license|sspl) ?(?:version |v ?)?1(?: 0)?
polyform-noncommercial: polyform noncommercial(?: license)?
unlicense: unlicense
wtfpl: (?:wtfpl|do what the fuck you want to public license)
zlib: zlib(?: libpng)?(?: license| licence)?
libpng: (?:libpng|png reference library) license
openssl: openssl license
openldap: openldap public license
postgresql: postgresql licen[cs]e
python-2.0: (?:python software foundation|psf|python) license(?: version 2)?
php-3.01: php license (?:version |v ?)?3 01
ruby: ruby license
perl: same terms as perl(?: itself)?
ofl-1.1: (?:sil )?(?:open font licen[cs]e|ofl) (?:version |v ?)?1 1
odbl-1.0: (?:open (?:data commons )?(?:open )?database licen[cs]e|odbl)(?: (?:version |v ?)?1 0)?
odc-by-1.0: (?:open data commons attribution license|odc by)(?: (?:version |v ?)?1 0)?
pddl-1.0: (?:public domain dedication and license|pddl)(?: (?:version |v ?)?1 0)?
ogl-3.0: open government licen[cs]e (?:version |v ?)?3(?: 0)?
cc0-1.0: (?:cc0|cc zero|creative commons zero)(?: 1 0)?(?: universal)?
cc-by-nc-nd: (?:cc by nc nd|creative commons attribution non ?commercial no ?deriv\\w*)(?: (?:international )?[1-4] [05])?
cc-by-nc-sa: (?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: (?:international )?[1-4] [05])?
cc-by-nc: (?:cc by nc|creative commons attribution non ?commercial)(?: (?:international )?[1-4] [05])?
cc-by-nd: (?:cc by nd|creative commons attribution no ?deriv\\w*)(?: (?:international )?[1-4] [05])?
cc-by-sa: (?:cc by sa|creative commons attribution share ?alike)(?: (?:international )?[1-4] [05])?
cc-by-4.0: (?:cc by|creative commons attribution)(?: international)? 4 0
cc-by-3.0: (?:cc by|creative commons attribution)(?: unported)? 3 0
openrail: (?:open ?rail|responsible ai license)(?: m)?
llama-community: llama(?: [234](?: [123])?)? community license
"""
#: How a name is put, by falling priority, with how sure each form is.
FORMS = {
    r"spdx license identifier {}": 1.0,
    r"(?:licen[sc]ed|released|distributed|available|published|provided|shared) (?:to you )?under (?:the )?(?:terms of )?(?:the )?{}": 0.95,
    r"(?:subject to|governed by|covered by|terms of|conditions of|see|copy of) (?:the )?(?:terms of )?(?:the )?{}": 0.85,
    r"{}(?: only| or later| or any later version)? (?:licen[sc]ed|license text|license agreement|copyright)": 0.7,
}
#: Sentences of license texts.
TEXTS = """
mit: permission is hereby granted free of charge to any person obtaining a copy
isc: permission to use copy modify and or distribute this software for any purpose
bsd-3-clause: neither the name of .{1,80}? may be used to endorse or promote products
bsd: redistribution and use in source and binary forms with or without modification
bsd-4-clause: all advertising materials mentioning features or use of this software must display
apache-2.0: unless required by applicable law or agreed to in writing software distributed under the license
gpl: free software you can redistribute it and or modify it under the terms of
zlib: altered source versions must be plainly marked as such
boost-1.0: permission is hereby granted free of charge to any person or organization obtaining a copy
unlicense: free and unencumbered software released into the public domain
public-domain: (?:dedicated|released|placed) (?:in|into|to) the public domain
no-warranty: provided as is without warranty of any kind
copyright-notice: copyright (?:c )?(?:19|20)[0-9][0-9]
proprietary: (?:unauthorized|unauthorised) (?:copying|reproduction|use|distribution) .{0,60}?(?:strictly )?prohibited
permission-required: (?:no part of this|may not be reproduced) .{1,80}? (?:without|prior) .{0,20}?permission
"""


class Rule(NamedTuple):
    label: str
    sure: float
    pattern: re.Pattern
    needs: str  # a word, or start of one, that every match holds


@cache
def rules() -> list[Rule]:
    """All rules, by falling priority: each license name in each form, then sentences of license texts."""
    entries = [line.split(": ", 1) for line in NAMES.strip().splitlines()]
    out = []
    for form, sure in FORMS.items():
        needs = "spdx" if "spdx" in form else ""
        out += [Rule(label, sure, re.compile(r"(?<![^ ])" + form.format(f"(?:{name})") + r"(?![^ ])"), needs) for label, name in entries]
    for label, sentence in (line.split(": ", 1) for line in TEXTS.strip().splitlines()):
        plain = re.match(r"[a-z]+", sentence)
        out.append(Rule(label, 0.8, re.compile(r"(?<![^ ])(?:" + sentence + r")(?![^ ])"), plain[0] if plain else ""))
    return out


@cache
def filters() -> list[str]:
    """Patterns for whole lower-case texts: one of them finds something in every text that has a base phrase or matches a rule.

    They are the rules themselves, with any signs between the words.  Sentences end before their first free part.
    Each form has a pattern of its own, since the search is far slower in one that joins them all.
    """
    names = "|".join(line.split(": ", 1)[1] for line in NAMES.strip().splitlines())
    sentences = [line.split(": ", 1)[1].split(" .{")[0] for line in TEXTS.strip().splitlines()]
    known = ["|".join([*BASE, *sentences]), *(form.format(f"(?:{names})") for form in FORMS)]
    return [f"(?:^|{GAP})(?:" + k.replace(r"\w", WORD[:-1]).replace(" ", f"(?:{GAP}+)") + ")" for k in known]


def may_match(text: pa.Array) -> pa.Array:
    """Which lower-case texts can have a base phrase or match a rule."""
    return reduce(pc.or_, (pc.match_substring_regex(text, f) for f in filters()))


def detect(words: str) -> list[tuple[str, float, int, int]]:
    """Detections in lower-case words with one space between them: ``label, sure, start, end`` in characters.

    Rules apply in order.  A match that lies inside one already kept is suppressed, so "gpl 2" inside a longer notice
    is not told twice, while two notices side by side both stay.
    """
    kept: list[tuple[str, float, int, int]] = []
    for rule in rules():
        if rule.needs in words:
            for m in rule.pattern.finditer(words):
                if not any(a <= m.start() and m.end() <= b for _, _, a, b in kept):
                    kept.append((rule.label, rule.sure, *m.span()))
    return kept


def scan(text: str) -> tuple[int, int | None, int | None, str, str, float]:
    """One text's ``n_base, first_word, last_word, base_labels, labels, score``; ``text`` is in lower case."""
    words = " ".join(re.findall(WORD, text))
    places, base = [], set()
    for phrase, label in BASE.items():
        found = [words.count(" ", 0, m.start()) for m in re.finditer(rf"(?<![^ ])(?={phrase}(?![^ ]))", words)]
        places += found
        base |= {label} if found else set()
    more = detect(words)
    score = max([0.6 * bool(base), *(sure for _, sure, _, _ in more)])
    return (len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | {m[0] for m in more})), score)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find license notices in every whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A-Z is lower-cased and words are runs of
    letters and digits.  Returns one row per input row: ``doc_id, n_words``; ``n_base, first_word, last_word,
    base_labels`` for the places of the base phrases, counted in words from 0; ``labels`` of all rules and base
    phrases; and ``score``, how sure the surest detection is.  A null text counts as empty.  Texts without any
    keyword, nearly all, are settled by a vectorised search.
    """
    columns = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
               "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}
    nothing = (0, None, None, "", "", 0.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pc.ascii_lower(batch.column(1))
            hit = may_match(text).to_pylist()
            rows = [scan(text[i].as_py()) if h else nothing for i, h in enumerate(hit)]
            counts = pc.count_substring_regex(text, WORD).cast(pa.int64())
            found = [pa.array(list(c), t) for c, t in zip(zip(*rows), list(columns.values())[1:])] if rows else [
                pa.array([], t) for t in list(columns.values())[1:]]
            yield pa.record_batch([batch.column(0), counts, *found], ["doc_id", *columns])

    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return docs.mapInArrow(run, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                                "base_labels string, labels string, score double")
