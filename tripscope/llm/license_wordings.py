"""What licence notices look like: the names of common licences, their recommended headers, and their full texts."""

from __future__ import annotations

import re
from importlib.resources import files

#: Words that a name of few words needs before it, so that it is a notice and no mere mention.
LEADS = ["under", "under the", "under a", "terms of the", "conditions of the"] + [
    f"{verb} under {article}".strip()
    for verb in ("licensed", "released", "distributed", "available", "published", "provided", "licenced")
    for article in ("the", "an", "")
]
#: A notice has at least this many words.
MIN_WORDS = 5
#: Full texts longer than LONG words are looked for in passages of PASSAGE words.
LONG, PASSAGE = 250, 100

GNU = {
    "GPL": ("General Public License", "program", ("1", "2", "3")),
    "LGPL": ("Lesser General Public License", "library", ("2", "2.1", "3")),
    "AGPL": ("Affero General Public License", "program", ("3",)),
}
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
NAMES = {
    "Apache-2.0 short": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache-2.0", "Apache Software License 2.0"],
    "Apache short": ["Apache License", "Apache Software License"],
    "MIT short": ["MIT License", "MIT/X11 License", "Expat License", "MIT Open Source License"],
    "BSD-2-Clause short": ["BSD 2-Clause", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License", "two-clause BSD License"],
    "BSD-3-Clause short": ["BSD 3-Clause", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License", "three-clause BSD License"],
    "BSD short": ["BSD License", "BSD-style License"],
    "ISC short": ["ISC License"],
    "MPL-2.0 short": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0", "MPL version 2.0"],
    "MPL-1.1 short": ["Mozilla Public License, version 1.1", "Mozilla Public License 1.1", "MPL 1.1", "MPL version 1.1"],
    "MPL short": ["Mozilla Public License"],
    "CC0-1.0": ["CC0 1.0", "CC0 License", "CC0 1.0 Universal", "Creative Commons Zero", "Creative Commons CC0", "CC0 Public Domain Dedication"],
}


def _names() -> dict[str, list[str]]:
    """The names of each licence, with and without its version."""
    names = dict(NAMES)
    for short, (full, _, versions) in GNU.items():
        names[f"{short} short"] = [f"GNU {full}", f"{short} License", f"GNU {short}"]
        for v in versions:
            forms = [f"{name}{joint}{v}" for name in (f"GNU {full}", short, f"GNU {short}") for joint in (" version ", " v", " v. ", " ")]
            names[f"{short}-{v if '.' in v else v + '.0'} short"] = [*forms, f"{short}v{v}", f"version {v} of the GNU {full}", f"version {v} of the {short}"]
    names["LGPL-2.0 short"] += [f"GNU Library General Public License{joint}2" for joint in (" version ", " v", " ")]
    for short, full in CREATIVE_COMMONS.items():
        names[f"CC-{short}"] = [f"Creative Commons {full} License", f"CC {short} License"]
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            names[f"CC-{short}-{v}"] = [f"CC {short} {v}", f"Creative Commons {full} {v}", f"Creative Commons {full} License {v}"]
    return names


def short_names() -> list[tuple[str, str]]:
    """(notice, name) for names too short to be looked for in running text, as lower-case words; they count on lines of their own."""
    found = set()
    for notice, names in _names().items():
        licence = notice.removesuffix(" short")
        found |= {(f"{licence} line", " ".join(_words(name))) for name in [licence, *names] if len(_words(name)) < MIN_WORDS}
    return sorted(found)


def _headers() -> list[tuple[str, str]]:
    """What the GNU and Mozilla licences ask to be put at the head of a file."""
    found = [("MPL-2.0 header", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
              "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.")]
    for short, (full, thing, versions) in GNU.items():
        for what in dict.fromkeys((thing, "program")):
            text = f"This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {full} as published by the Free Software Foundation"
            found.append((f"{short} header", text))
            for v in versions:
                for either in ("either version", "version"):
                    found.append((f"{short}-{v if '.' in v else v + '.0'} header", f"{text}, {either} {v} of the License"))
    return found


def _words(text: str) -> list[str]:
    return re.sub("[^a-z0-9]+", " ", text.lower()).split()


def _texts() -> list[tuple[str, str]]:
    """The full texts, long ones in passages; a passage that several licences have word for word is named after all of them."""
    texts = {f.name.removesuffix(".txt"): _words(f.read_text("utf-8")) for f in files(__package__).joinpath("license_texts").iterdir()}
    whole = {name: f" {' '.join(words)} " for name, words in texts.items()}
    found = []
    for name, words in sorted(texts.items()):
        n = 1 if len(words) <= LONG else len(words) // PASSAGE
        for i in range(n):
            passage = " ".join(words[i * len(words) // n : (i + 1) * len(words) // n])
            owners = [name] if n == 1 else [other for other, text in sorted(whole.items()) if f" {passage} " in text]
            found.append((f"{' or '.join(owners)} text", passage))
    return found


def wordings() -> list[tuple[str, str]]:
    """(notice, wording) for all common licences; a notice has many wordings."""
    short = set()
    for notice, names in _names().items():
        for name in names:
            words = _words(name)
            phrases = [words] if len(words) >= MIN_WORDS else [_words(lead) + words for lead in [*LEADS, "SPDX-License-Identifier:"]]
            fit = [" ".join(p) for p in phrases if len(p) >= MIN_WORDS]
            # A phrase that ends in a shorter one adds nothing to it.
            short |= {(notice, p) for p in fit if not any(p.endswith(f" {q}") for q in fit)}
    return sorted(short) + _headers() + _texts()
