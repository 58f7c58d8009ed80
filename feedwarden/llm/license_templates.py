"""Templates used to detect licence notices."""

import re
from dataclasses import dataclass

# List characters individually: Java's regex engine matches them in a single lookup, whereas it
# tests ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
# A word is a sequence of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = f"[^{_SEPARATORS}]+"


@dataclass(frozen=True)
class Template:
    """A passage that identifies a licence.

    Key phrases, marked with double braces, must match word for word; the rest may vary. A passage
    without braces is treated as a single key phrase.
    """

    label: str
    passage: str

    @property
    def words(self) -> list[str]:
        """All words in the passage."""
        return _words(self.passage)

    @property
    def key_phrases(self) -> list[list[str]]:
        """The words of each required phrase."""
        marked_phrases = re.findall(r"\{\{(.*?)}}", self.passage, re.DOTALL)
        return [_words(phrase) for phrase in marked_phrases] or [self.words]


def _words(passage: str) -> list[str]:
    return re.findall(WORD_PATTERN, passage.encode().lower().decode())


BASE_TEMPLATES = (
    Template("mit", "under the MIT License"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)

# Names of common licences, and sentences from their published texts and standard notices.
TEMPLATES = (
    *BASE_TEMPLATES,
    Template("agpl-3", "GNU Affero General Public License"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template("apache-2", "www.apache.org/licenses/LICENSE-2.0"),
    Template(
        "bsd",
        """{{Redistribution and use in source and binary forms}}, with or without modification,
        {{are permitted}} provided that the following conditions are met""",
    ),
    Template(
        "bsd-3-clause",
        """nor the names of its contributors may be used to {{endorse or promote products derived}}
        from this software {{without specific prior written permission}}""",
    ),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0"),
    Template("gpl-2", "GNU General Public License, version 2"),
    Template(
        "gpl-2",
        """under the terms of the {{GNU General Public License}} as published by the Free Software
        Foundation; either {{version 2}} of the License""",
    ),
    Template("gpl-3", "GNU General Public License, version 3"),
    Template(
        "gpl-3",
        """under the terms of the {{GNU General Public License}} as published by the Free Software
        Foundation, either {{version 3}} of the License""",
    ),
    Template(
        "isc",
        """{{Permission to use, copy, modify}}, and/or distribute this software for any purpose
        {{with or without fee is hereby granted}}""",
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template(
        "mit",
        """{{Permission is hereby granted, free of charge}}, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        {{without restriction}}""",
    ),
    Template("mpl-2", "Mozilla Public License, v. 2.0"),
    Template("mpl-2", "Mozilla Public License Version 2.0"),
    Template(
        "unlicense",
        "This is {{free and unencumbered}} software released into the {{public domain}}",
    ),
)
