"""Short statements that name a license, such as "released under the MIT License".

Statements are retrieved by their usual wordings (``WORDINGS``). One word decides
the license or its version, so what is retrieved is then read word by word: an
opening, the license's name in any of its usual forms, and the version. Names
follow the SPDX list; a version is named only if the text states it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

# Words before a license's name, and the names as texts write them, without versions.
OPENINGS = ["under", "under the", "under a", "under an", "of", "of the", "terms", "conditions", "either", "license", "licence", "license identifier", "licence identifier"]
WRITTEN_NAMES = [
    "AGPL", "AGPLv3", "Affero General Public License", "GNU AGPL", "GNU AGPLv3", "GNU Affero General Public License",
    "Apache", "Apache License", "Apache Software License", "Artistic License",
    "BSD", "BSD License", "BSD 2 Clause", "BSD 3 Clause", "BSD three clause", "BSD two clause", "BSD style license", "2 Clause BSD", "3 Clause BSD", "two clause BSD", "three clause BSD",
    "FreeBSD license", "Modified BSD", "New BSD", "Revised BSD", "Simplified BSD",
    "BSL", "Boost Software License", "CC BY", "CC Attribution", "CC0", "CC Zero", "CDDL", "Common Development and Distribution License",
    "Creative Commons Attribution", "Creative Commons BY", "Creative Commons CC0", "Creative Commons Zero",
    "EPL", "Eclipse Public License", "EUPL", "European Union Public License", "Expat", "Expat License",
    "Free Documentation License", "GFDL", "GNU Free Documentation License", "GNU FDL",
    "General Public License", "GNU General Public License", "GNU GPL", "GNU GPLv2", "GNU GPLv3", "GPL", "GPLv2", "GPLv3",
    "GNU LGPL", "GNU LGPLv2", "GNU LGPLv3", "GNU Lesser General Public License", "GNU Library General Public License", "LGPL", "LGPLv2", "LGPLv3", "Lesser General Public License", "Library General Public License",
    "ISC", "ISC License", "MIT", "MIT License", "MPL", "MPLv2", "Mozilla Public License",
    "ODbL", "Open Database License", "Open Data Commons Open Database License", "OFL", "Open Font License", "SIL OFL", "SIL Open Font License",
    "Unlicense", "zlib", "zlib License",
]
WORDINGS = {f"{opening} {name}": f"{opening} {name}" for opening in OPENINGS for name in WRITTEN_NAMES}

# In the patterns a blank stands for whatever separates two words.
LICENSE = "licen[sc]e"
FAMILIES = {
    "AGPL": rf"(?:gnu )?(?:affero general public {LICENSE}|agpl)",
    "LGPL": rf"(?:gnu )?(?:(?:lesser|library) general public {LICENSE}|lgpl)",
    "GPL": rf"(?:gnu )?(?:general public {LICENSE}|gpl)",
    "GFDL": rf"(?:gnu )?(?:free documentation {LICENSE}|gfdl)",
    "Apache": rf"apache(?: software)?(?: {LICENSE})?",
    "MPL": rf"mozilla public {LICENSE}|mpl",
    "EPL": rf"eclipse public {LICENSE}|epl",
    "EUPL": rf"european union public {LICENSE}|eupl",
    "CDDL": rf"common development and distribution {LICENSE}|cddl",
    "BSL": rf"boost software {LICENSE}|bsl",
    "OFL": rf"(?:sil )?(?:open font {LICENSE}|ofl)",
    "ODbL": rf"(?:open data commons )?(?:open database {LICENSE}|odbl)",
    "Artistic": rf"artistic {LICENSE}",
    "CC0": rf"(?:creative commons )?(?:cc0|zero)(?: public domain dedication| {LICENSE})?",
    "CC": rf"(?:creative commons|cc) (?P<terms>(?:by|attribution)(?: (?:nc|nd|sa|non ?commercial|no ?deriv(?:ative)?s(?: works)?|share ?alike))*)(?: {LICENSE})?",
    "BSD-3-Clause": rf"(?:bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd)(?: {LICENSE})?",
    "BSD-2-Clause": rf"(?:bsd (?:2|two) clause|(?:2|two) clause bsd|(?:simplified|freebsd) bsd)(?: {LICENSE})?",
    "BSD": rf"bsd(?: style)?(?: {LICENSE})?",
    "MIT": rf"(?:mit|expat)(?: {LICENSE})?",
    "ISC": rf"isc(?: {LICENSE})?",
    "Zlib": rf"zlib(?: {LICENSE})?",
    "Unlicense": "unlicense",
}
VERSIONED = frozenset("AGPL LGPL GPL GFDL Apache MPL EPL EUPL CDDL BSL OFL ODbL Artistic CC0 CC".split())
LATER = "(?P<later>[+]| or(?: at your option)?(?: any)? (?:later|newer)(?: versions?)?)"
VERSION = rf"(?: (?:version |v(?:er)? ?)?|v)(?P<version>[0-9](?:[.][0-9])*)(?: (?:international|unported|universal|generic|{LICENSE}))*{LATER}?"


def compiled(pattern: str) -> re.Pattern[bytes]:
    """Words are runs of letters and digits in lower case; bytes beyond ASCII count as letters."""
    return re.compile(pattern.replace(" ?", "[^0-9a-z\x80-\xff]*").replace(" ", "[^0-9a-z\x80-\xff]+").encode("latin-1"))


TERMS = compiled("(?P<BY>by|attribution)|(?P<NC>nc|non ?commercial)|(?P<ND>nd|no ?deriv)|(?P<SA>sa|share ?alike)")
END = "(?![0-9a-z\x80-\xff])"
NAMES = [(family, compiled(f"(?:{name})(?:{VERSION})?{END}" if family in VERSIONED else f"(?:{name}){END}")) for family, name in FAMILIES.items()]
OPENING = compiled(
    rf"under(?: the)?(?: terms(?: and conditions)?(?: of)?)?(?: either(?: of)?)?(?: (?:the|an?))?(?: version (?P<version>[0-9](?:[.][0-9])*){LATER}? of the)? |{LICENSE}(?: identifier)? ?: ?"
)
VERB = compiled(f"(?<![0-9a-z\x80-\xff])(?:(?:this|the) [a-z]+ is )?(?:(?:dual|re) )?(?:licen[sc]ed|released|distributed|published|available|provided|offered|shared|issued|covered) $|(?<![0-9a-z\x80-\xff])spdx $")
JOINED = compiled(" ?(?:(?:and|or)(?: under)?(?: (?:the|an?))?|/) ")
# Names that mean a license only after a verb or with one of these in them.
SURE = re.compile(rb"licen|public|gpl|^cc|commons|clause|[0-9]")
LOOK_BACK = 80


def license_name(family: str, found: re.Match[bytes], opening: re.Match[bytes] | None) -> str:
    """The license's short name with its terms and version."""
    if family not in VERSIONED:
        return family
    if family == "CC":
        family = "-".join(["CC", *(term.lastgroup for term in TERMS.finditer(found["terms"]))])
    stated = found if found["version"] else opening if opening and opening["version"] else None
    if not stated:
        return family
    version = stated["version"].decode()
    return f"{family}-{version if '.' in version else version + '.0'}{'-or-later' if stated['later'] else ''}"


def named(text: bytes, at: int) -> tuple[str, re.Match[bytes]] | None:
    """The family of the license whose name stands here."""
    return next(((family, found) for family, name in NAMES if (found := name.match(text, at))), None)


def statements(text: bytes) -> Iterator[tuple[str, int, int, int]]:
    """Name, first and last byte (exclusive) of every license stated in a text in lower case, and the statement's first byte.

    A further license joined by "or" or "and" has a range of its own in the same statement.
    """
    done = 0
    for opening in OPENING.finditer(text):
        hit = named(text, opening.end()) if opening.start() >= done else None
        if not hit:
            continue
        back = max(done, opening.start() - LOOK_BACK)
        verb = VERB.search(text[back : opening.start()])
        if not (verb or text.startswith(b"licen", opening.start()) or SURE.search(hit[1][0])):
            continue
        whole = start = back + verb.start() if verb else opening.start()
        by = opening
        while hit:
            done = hit[1].end()
            yield license_name(*hit, by), start, done, whole
            joined = JOINED.match(text, done)
            hit, by = named(text, joined.end()) if joined else None, None
            start = joined.end() if joined else done
