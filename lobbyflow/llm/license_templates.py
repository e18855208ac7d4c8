"""Default license text and notice templates for license detection."""

from __future__ import annotations

from importlib import resources
from importlib.resources.abc import Traversable
from typing import NamedTuple

ALL_RIGHTS_RESERVED = "LicenseRef-all-rights-reserved"

# Maps SPDX identifiers to the aliases used in license notices.
LICENSE_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License 3", "GNU AGPL 3", "AGPL 3"],
    "Apache-2.0": ["Apache License 2.0", "Apache 2.0", "Apache Software License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License"],
    "BSL-1.0": ["Boost Software License"],
    "CC0-1.0": ["CC0", "Creative Commons Zero", "Creative Commons CC0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "EPL 2.0"],
    "GFDL-1.3": ["GNU Free Documentation License 1.3", "GFDL 1.3"],
    "GPL-2.0": ["GNU General Public License 2", "GNU GPL 2", "GPL 2"],
    "GPL-3.0": ["GNU General Public License 3", "GNU GPL 3", "GPL 3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License 2.1", "GNU LGPL 2.1", "LGPL 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License 3", "GNU LGPL 3", "LGPL 3"],
    "MIT": ["MIT License", "Expat License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "MPL 2.0"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
}
# Creative Commons conditions, their valid combinations, and license versions.
CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_COMBINATIONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
CC_VERSIONS = ("2.0", "3.0", "4.0")
# Phrases that introduce the license name in a grant statement, regardless of the verb used.
GRANT_PHRASES = ("under the {}", "under the terms of the {}", "License: {}")
# Titles that disambiguate licenses whose text is nearly identical to another license or version.
LICENSE_TITLES = {
    "CC-BY-3.0": "Attribution 3.0",
    "CC-BY-SA-3.0": "Attribution-ShareAlike 3.0",
    "CC-BY-SA-4.0": "Attribution-ShareAlike 4.0",
    "GFDL-1.3": "Version 1.3, 3 November 2008",
    "GPL-2.0": "Version 2, June 1991",
    "GPL-3.0": "Version 3, 29 June 2007",
    "LGPL-2.1": "Version 2.1, February 1999",
}


class Template(NamedTuple):
    """A license text variant. ``title`` is a substring of ``text`` whose bigrams are required for a match."""

    license: str
    text: str
    title: str = ""


def load_templates(folder: Traversable) -> list[Template]:
    """Load one template per ``IDENTIFIER.txt`` file, following the layout of the SPDX License List."""
    files = sorted(
        (file for file in folder.iterdir() if file.name.endswith(".txt")),
        key=lambda file: file.name,
    )
    return [
        Template(file.name.removesuffix(".txt"), file.read_text(encoding="utf-8"))
        for file in files
    ]


def default_templates() -> list[Template]:
    """Return the bundled license bodies, short licenses and standard headers, plus one-line notices for all licenses."""
    folder = resources.files("lobbyflow.llm") / "license_texts"
    aliases = dict(LICENSE_NAMES)
    for combination in CC_COMBINATIONS:
        full_name = " ".join(
            CC_CONDITIONS[condition] for condition in combination.split("-")
        )
        for version in CC_VERSIONS:
            identifier = f"CC-{combination}-{version}"
            aliases[identifier] = [
                identifier,
                f"Creative Commons {full_name} {version}",
            ]
    return [
        *(
            body._replace(title=LICENSE_TITLES.get(body.license, ""))
            for body in load_templates(folder / "bodies")
        ),
        *load_templates(folder),
        *(
            Template(spdx_id, phrase.format(alias))
            for spdx_id in aliases
            for alias in aliases[spdx_id]
            for phrase in GRANT_PHRASES
        ),
        *(
            Template(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
            for spdx_id in aliases
        ),
        Template(ALL_RIGHTS_RESERVED, "All rights reserved"),
    ]
