"""Names, standard notices and full texts of common licences, keyed by SPDX identifier.

The full texts are the published versions, stored in ``licence_texts``. A licence with only a name
is detected where a file declares it; its text is reported as unknown unless the caller supplies it.
"""

from __future__ import annotations

from importlib import resources

END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# Common names for each licence, in addition to its SPDX identifier.
_LICENCE_ALIASES = {
    "Apache-2.0": ("Apache License, Version 2.0",),
    "Artistic-1.0-Perl": (),
    "BSD-2-Clause": ("Simplified BSD License",),
    "BSD-3-Clause": ("New BSD License", "Revised BSD License", "Modified BSD License"),
    "CC0-1.0": ("Creative Commons Zero 1.0 Universal Public Domain Dedication",),
    "ISC": ("ISC License",),
    "MIT": ("MIT License", "Expat License"),
    "MPL-1.1": ("Mozilla Public License Version 1.1",),
    "MPL-2.0": ("Mozilla Public License Version 2.0",),
    "Unlicense": ("The Unlicense",),
}
# Standard file header notices, split into paragraphs.
_NOTICES = {
    "Apache-2.0": (
        'under the Apache License, Version 2.0 (the "License"); you may not use this file except'
        " in compliance with the License.",
        "You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under"
        ' the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY'
        " KIND, either express or implied. See the License for the specific language governing"
        " permissions and limitations under the License.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If"
        " a copy of the MPL was not distributed with this file, You can obtain one at",
    ),
}
# GNU licence names and versions, and the notice shared by the GNU software licences.
_GNU_FAMILIES = {
    "GPL": ("GNU General Public License", ("1.0", "2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.0", "2.1", "3.0")),
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
    "GFDL": ("GNU Free Documentation License", ("1.2", "1.3")),
}
_LGPL_2_0_TITLE = "GNU Library General Public License"
_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of"
    " the {0} as published by the Free Software Foundation, either version {1} of the License, or"
    " (at your option) any later version.",
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;"
    " without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
    " See the {0} for more details.",
)
# Creative Commons licence elements and their valid combinations.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")


def load_licence_texts() -> dict[str, str]:
    directory = resources.files(__package__) / "licence_texts"
    files = sorted(directory.iterdir(), key=lambda file: file.name)
    return {file.name.removesuffix(".txt"): file.read_text("utf-8") for file in files}


def standard_notices() -> dict[str, tuple[str, ...]]:
    notices = dict(_NOTICES)
    for licence, (name, version) in _gnu_titles().items():
        if not licence.startswith("GFDL"):
            notices[licence] = tuple(
                paragraph.format(name, version) for paragraph in _GNU_NOTICE
            )
    return notices


def standard_templates() -> list[tuple[str, str]]:
    """Return ``(licence, text)`` pairs. Trailing notice paragraphs and appendices are optional."""
    names = dict(_LICENCE_ALIASES)
    for licence, (name, version) in _gnu_titles().items():
        names[licence] = (f"{name}, version {version}",)
    for variant in _CC_KINDS:
        elements = "-".join(_CC_ELEMENTS[element] for element in variant.split("-"))
        names[f"CC-{variant}-4.0"] = (
            f"Creative Commons {elements} 4.0 International License",
        )
    # Skip unversioned identifiers such as MIT, which could match unrelated acronyms.
    templates = [(licence, licence) for licence in names if not licence.isalpha()]
    templates += [
        (licence, name) for licence, aliases in names.items() for name in aliases
    ]
    for licence, paragraphs in standard_notices().items():
        templates += [
            (licence, "\n\n".join(paragraphs[: n + 1])) for n in range(len(paragraphs))
        ]
    for licence, text in load_licence_texts().items():
        templates += [(licence, text.partition(END_OF_TERMS)[0]), (licence, text)]
    return list(dict.fromkeys(templates))


def _gnu_titles() -> dict[str, tuple[str, str]]:
    titles = {
        f"{family}-{version}": (name, version.removesuffix(".0"))
        for family, (name, versions) in _GNU_FAMILIES.items()
        for version in versions
    }
    return titles | {"LGPL-2.0": (_LGPL_2_0_TITLE, "2")}
