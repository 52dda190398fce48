"""Text templates for license detection."""

import re
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from math import ceil
from string import ascii_lowercase, ascii_uppercase

# Matches runs of digits, lowercase letters and non-ASCII characters. Assumes A-Z have already been lowercased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """License text that matches any block containing at least a ``threshold`` fraction of its distinct words.

    Word order is ignored by default. That would cause false positives for short texts, so ``is_phrase`` requires
    an exact word sequence.
    """

    label: str
    text: str
    threshold: float = 0.8
    is_phrase: bool = False

    def __post_init__(self) -> None:
        if not self.words or not 0 < self.threshold <= 1:
            raise ValueError(
                f"a template of {self.label} needs words, and a threshold above 0 and up to 1"
            )

    @cached_property
    def words(self) -> list[str]:
        return re.findall(
            WORD_PATTERN,
            self.text.translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
        )

    @property
    def needed(self) -> int:
        """Minimum number of distinct template words a block must contain to match."""
        return max(ceil(round(self.threshold * len(set(self.words)), 9)), 1)


def make_phrase_template(label: str, text: str) -> Template:
    """Create a template that requires an exact phrase match."""
    return Template(label, text, threshold=1.0, is_phrase=True)


def make_passage_templates(
    label: str, text: str, max_words: int, threshold: float = 0.9
) -> list[Template]:
    """Split the full text into templates of roughly equal length, each with at most ``max_words`` words."""
    words = Template(label, text).words
    num_passages = ceil(len(words) / max_words)
    offsets = [len(words) * i // num_passages for i in range(num_passages + 1)]
    return [
        Template(label, " ".join(words[start:stop]), threshold)
        for start, stop in pairwise(offsets)
    ]


# Names of the three most common licenses.
BASE_PHRASES = (
    make_phrase_template("mit", "MIT License"),
    make_phrase_template("apache", "Apache License"),
    make_phrase_template("gpl", "General Public License"),
)

# Additional license names, abbreviations and SPDX tags.
OTHER_PHRASES = (
    make_phrase_template("agpl", "Affero General Public License"),
    make_phrase_template("agpl", "SPDX-License-Identifier: AGPL"),
    make_phrase_template("all-rights-reserved", "All rights reserved"),
    make_phrase_template("apache", "SPDX-License-Identifier: Apache"),
    make_phrase_template("bsd", "BSD License"),
    make_phrase_template("bsd", "SPDX-License-Identifier: BSD"),
    make_phrase_template("cc-by", "CC BY 3.0"),
    make_phrase_template("cc-by", "CC BY 4.0"),
    make_phrase_template("cc-by", "Creative Commons Attribution 4.0"),
    make_phrase_template("cc-by-nc", "CC BY-NC"),
    make_phrase_template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    make_phrase_template("cc-by-nd", "CC BY-ND"),
    make_phrase_template("cc-by-sa", "CC BY-SA"),
    make_phrase_template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    make_phrase_template("cc0", "CC0 1.0"),
    make_phrase_template("epl", "Eclipse Public License"),
    make_phrase_template("gfdl", "GNU Free Documentation License"),
    make_phrase_template("gpl", "SPDX-License-Identifier: GPL"),
    make_phrase_template("lgpl", "Lesser General Public License"),
    make_phrase_template("lgpl", "SPDX-License-Identifier: LGPL"),
    make_phrase_template("mit", "SPDX-License-Identifier: MIT"),
    make_phrase_template("mpl", "Mozilla Public License"),
)

# Grant clauses from the standard notices of public licenses.
NOTICES = (
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at www.apache.org/licenses",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        threshold=0.9,
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at mozilla.org/MPL",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
    ),
    Template(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to alter it and redistribute it freely, subject to the following restrictions",
    ),
)

TEMPLATES = BASE_PHRASES + OTHER_PHRASES + NOTICES
