"""Default notice templates for license scanning."""

from __future__ import annotations

import re
import string
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

# List the separators individually: Java's regex engine checks listed characters with one table
# lookup, but tests ranges sequentially, which is several times slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}"
    for code in range(128)
    if chr(code) not in string.digits + string.ascii_lowercase
)

# Matches a word in ASCII-lowercased text: a run of digits, a-z and non-ASCII characters.
LICENSE_WORD = f"[^{_SEPARATORS}]+"

_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class Phrase(NamedTuple):
    """A sequence of consecutive words and the offset of its first word in the template."""

    offset: int
    words: tuple[str, ...]


@dataclass(frozen=True)
class Template:
    """A license notice template. Braces mark the key phrases that a match must contain."""

    label: str
    text: str

    def __post_init__(self) -> None:
        if not self.key_phrases or not all(phrase.words for phrase in self.key_phrases):
            raise ValueError(
                f"a template of {self.label} needs key phrases with words in braces"
            )

    @cached_property
    def _parts(self) -> list[Phrase]:
        parts, offset = [], 0
        for part in re.split(r"\{([^{}]*)\}", self.text.translate(_LOWERCASE_TABLE)):
            parts.append(Phrase(offset, tuple(re.findall(LICENSE_WORD, part))))
            offset += len(parts[-1].words)
        return parts

    @property
    def words(self) -> list[str]:
        return [word for part in self._parts for word in part.words]

    @property
    def key_phrases(self) -> list[Phrase]:
        return self._parts[1::2]


# Standard notices and opening sentences of widely used public licenses.
TEMPLATES = (
    Template("mit", "Released {under the MIT License}."),
    Template("mit", "{SPDX-License-Identifier: MIT}"),
    Template(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), {to deal in the Software '
        "without restriction}",
    ),
    Template("apache-2", "Licensed under the {Apache License, Version 2}.0."),
    Template("apache-2", "{SPDX-License-Identifier: Apache-2.0}"),
    Template(
        "gpl-2",
        "This work is licensed under the {GNU General Public License, version 2}.",
    ),
    Template("gpl-2", "{SPDX-License-Identifier: GPL-2.0}"),
    Template(
        "gpl-2",
        "under the terms of the {GNU General Public License} as published by the Free Software "
        "Foundation; either {version 2 of the License}, or (at your option) any later version.",
    ),
    Template(
        "gpl-3",
        "This work is licensed under the {GNU General Public License, version 3}.",
    ),
    Template("gpl-3", "{SPDX-License-Identifier: GPL-3.0}"),
    Template(
        "gpl-3",
        "under the terms of the {GNU General Public License} as published by the Free Software "
        "Foundation, either {version 3 of the License}, or (at your option) any later version.",
    ),
    Template("lgpl", "under the terms of the {GNU Lesser General Public License}"),
    Template("agpl", "under the terms of the {GNU Affero General Public License}"),
    Template("gfdl", "under the terms of the {GNU Free Documentation License}"),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}.",
    ),
    Template("epl", "made available under the terms of the {Eclipse Public License}"),
    Template(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, "
        "{are permitted provided} that the following conditions are met",
    ),
    Template(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee is hereby granted}",
    ),
    Template("bsl-1", "Distributed under the {Boost Software License, Version 1}.0."),
    Template(
        "unlicense",
        "This is {free and unencumbered software released into the public domain}.",
    ),
    Template("cc0", "{CC0 1.0} Universal"),
    Template("cc-by", "Licensed under {CC BY 4.0}."),
    Template(
        "cc-by",
        "licensed under a {Creative Commons Attribution 4.0} International License",
    ),
    Template("cc-by-sa", "Licensed under {CC BY-SA} 4.0."),
    Template(
        "cc-by-sa", "licensed under a {Creative Commons Attribution-ShareAlike} 4.0"
    ),
    Template("cc-by-nd", "Licensed under {CC BY-ND} 4.0."),
    Template(
        "cc-by-nd", "licensed under a {Creative Commons Attribution-NoDerivatives} 4.0"
    ),
    Template("cc-by-nc", "Licensed under {CC BY-NC} 4.0."),
    Template(
        "cc-by-nc", "licensed under a {Creative Commons Attribution-NonCommercial} 4.0"
    ),
    Template("all-rights-reserved", "{All rights reserved}."),
)
