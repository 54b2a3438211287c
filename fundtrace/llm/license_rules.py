"""Signatures of licences: a keyword that must occur, a pattern, and how specific the pattern is.

Patterns apply without regard to the case of A-Z. Priority 3 names one version of a
licence, 2 a licence or a typical sentence of its text, and 1 says only that some
licence or copyright applies.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    priority: int


#: Licences with versions: label, keyword, names, versions.
VERSIONED = (
    ("apache", "apache", r"apache(?: software)?(?: licen[cs]e)?", ("1.0", "1.1", "2.0")),
    ("gpl", "general public", r"(?:gnu )?general public licen[cs]e", ("1", "2", "3")),
    ("gpl", "gpl", r"\bgpl", ("1", "2", "3")),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[cs]e", ("2.1", "3")),
    ("lgpl", "library", r"(?:gnu )?library general public licen[cs]e", ("2",)),
    ("lgpl", "lgpl", r"\blgpl", ("2", "2.1", "3")),
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e", ("1", "3")),
    ("agpl", "agpl", r"\bagpl", ("1", "3")),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[cs]e", ("1.1", "1.2", "1.3")),
    ("mpl", "mozilla", r"mozilla public licen[cs]e", ("1.0", "1.1", "2.0")),
    ("mpl", "mpl", r"\bmpl", ("1.0", "1.1", "2.0")),
    ("epl", "eclipse", r"eclipse public licen[cs]e", ("1.0", "2.0")),
    ("epl", "epl", r"\bepl", ("1.0", "2.0")),
    ("eupl", "european", r"european union public licen[cs]e", ("1.0", "1.1", "1.2")),
    ("eupl", "eupl", r"\beupl", ("1.0", "1.1", "1.2")),
    ("cddl", "development", r"common development and distribution licen[cs]e", ("1.0", "1.1")),
    ("cddl", "cddl", r"\bcddl", ("1.0", "1.1")),
    ("cpl", "common public", r"common public licen[cs]e", ("0.5", "1.0")),
    ("artistic", "artistic", r"artistic licen[cs]e", ("1.0", "2.0")),
    ("ofl", "open font", r"(?:sil )?open font licen[cs]e", ("1.0", "1.1")),
    ("boost", "boost", r"boost software licen[cs]e", ("1.0",)),
    ("osl", "open software", r"open software licen[cs]e", ("1.0", "2.0", "2.1", "3.0")),
    ("afl", "academic free", r"academic free licen[cs]e", ("1.1", "1.2", "2.0", "2.1", "3.0")),
    ("php", "php", r"php licen[cs]e", ("3.0", "3.01")),
    ("python", "python", r"python (?:software foundation )?licen[cs]e", ("2.0",)),
    ("lppl", "latex", r"latex project public licen[cs]e", ("1.0", "1.1", "1.2", "1.3")),
    ("odbl", "database", r"open database licen[cs]e", ("1.0",)),
    ("zpl", "zope", r"zope public licen[cs]e", ("1.1", "2.0", "2.1")),
    ("ms-pl", "microsoft", r"microsoft public licen[cs]e", ("1.0",)),
)

#: Elements of Creative Commons licences after attribution, short and in words.
CREATIVE_COMMONS = (
    ("", ""), ("-sa", "share ?-?alike"), ("-nc", "non-?commercial"), ("-nd", "no-?deriv(?:ative)?s?(?: works)?"),
    ("-nc-sa", "non-?commercial[ -]+share ?-?alike"), ("-nc-nd", "non-?commercial[ -]+no-?deriv(?:ative)?s?(?: works)?"),
)
CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

#: Licences and sentences without a version.
PLAIN = (
    Rule("mit", "mit", r"\bmit licen[cs]e", 2),
    Rule("mit", "permission is hereby", r"permission is hereby granted, free of charge, to any person", 2),
    Rule("isc", "isc", r"\bisc licen[cs]e", 2),
    Rule("isc", "permission to use", r"permission to use, copy, modify, and(?:/or)? distribute this software for any purpose", 2),
    Rule("bsd-2-clause", "bsd", r"(?:\b2|\btwo)[ -]clause bsd|(?:simplified|freebsd) bsd licen[cs]e|bsd[ -]2[ -]clause", 3),
    Rule("bsd-3-clause", "bsd", r"(?:\b3|\bthree)[ -]clause bsd|(?:new|modified|revised) bsd licen[cs]e|bsd[ -]3[ -]clause", 3),
    Rule("bsd-4-clause", "bsd", r"(?:\b4|\bfour)[ -]clause bsd|original bsd licen[cs]e|bsd[ -]4[ -]clause", 3),
    Rule("bsd", "bsd", r"\bbsd(?:[ -]style)? licen[cs]e", 2),
    Rule("bsd", "redistribut", r"redistributions? and use in source and binary forms", 2),
    Rule("zlib", "zlib", r"\bzlib(?:/libpng)? licen[cs]e", 2),
    Rule("zlib", "as-is", r"this software is provided 'as-is', without any express or implied warranty", 2),
    Rule("unlicense", "unlicense", r"\bunlicense\b", 2),
    Rule("unlicense", "public domain", r"free and unencumbered software released into the public domain", 3),
    Rule("wtfpl", "wtfpl", r"\bwtfpl\b", 2),
    Rule("openssl", "openssl", r"openssl licen[cs]e", 2),
    Rule("postgresql", "postgresql", r"postgresql licen[cs]e", 2),
    Rule("ruby", "ruby", r"ruby licen[cs]e", 2),
    Rule("x11", "x11", r"\bx11 licen[cs]e", 2),
    Rule("ncsa", "ncsa", r"(?:university of illinois/)?ncsa open source licen[cs]e", 2),
    Rule("cc0", "cc0", r"\bcc0\b(?:[ -]?1\.0)?", 3),
    Rule("cc0", "commons", r"creative commons zero", 3),
    Rule("cc0", "no rights", r"no rights reserved", 3),
    Rule("public-domain", "public domain", r"(?:in|into|to) the public domain|public domain (?:dedication|mark)", 2),
    Rule("apache", "apache", r"apache licen[cs]e", 2),
    Rule("gpl", "general public", r"(?:gnu )?general public licen[cs]e", 2),
    Rule("gpl", "gpl", r"\bgpl\b", 2),
    Rule("lgpl", "lesser", r"(?:gnu )?lesser general public licen[cs]e", 2),
    Rule("lgpl", "library", r"(?:gnu )?library general public licen[cs]e", 2),
    Rule("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e", 2),
    Rule("mpl", "mozilla", r"mozilla public licen[cs]e", 2),
    Rule("creative-commons", "commons", r"creative commons(?: licen[cs]e)?", 1),
    Rule("licensed", "licen", r"licen[cs]ed (?:under|by|to)|under (?:the )?(?:terms of )?(?:the |this |a )?licen[cs]e", 1),
    Rule("proprietary", "licen", r"proprietary licen[cs]e|end[ -]user licen[cs]e agreement", 2),
    Rule("copyright", "copyright", r"copyright (?:\(c\)|©|[0-9]{4}|by)", 1),
    Rule("copyright", "reserved", r"all rights reserved", 1),
)


#: Identifiers that a tag line in a source file names; those with versions have rules above.
TAGGED = ("MIT", "MIT-0", "ISC", "0BSD", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause", "Zlib", "Unlicense", "WTFPL", "CC0-1.0", "BSL-1.0", "PostgreSQL", "NCSA", "X11", "OpenSSL", "Ruby")


def rules() -> list[Rule]:
    """All signatures, with one for every version of a licence and for licences named by an identifier."""
    out = []
    for label, keyword, name, versions in VERSIONED:
        for v in versions:
            whole = v.removesuffix(".0")
            number = rf"{whole}(?:\.0)?" if "." not in whole else v.replace(".", r"\.")
            out.append(Rule(f"{label}-{v}", keyword, rf"{name}[,;]? ?-? ?(?:\(?version |v\.? ?)?{number}(?![0-9]|\.[0-9])", 3))
            out.append(Rule(f"{label}-{v}+", keyword, rf"{name}[,;]? ?-? ?(?:\(?version |v\.? ?)?{number}(?:\+|-or-later|,? or (?:\(at your option\) )?(?:any )?later)", 3))
    for short, words in CREATIVE_COMMONS:
        for v in CREATIVE_COMMONS_VERSIONS:
            number = v.replace(".", r"\.")
            out.append(Rule(f"cc-by{short}-{v}", "cc", rf"\bcc[ -]by{short}[ -]{number}", 3))
            out.append(Rule(f"cc-by{short}-{v}", "attribution", rf"(?:creative commons )?attribution{'[ -]+' + words if words else ''} {number}", 3))
        out.append(Rule(f"cc-by{short}", "cc", rf"\bcc[ -]by{short}\b", 2))
    out += [Rule(name.lower(), "spdx", rf"spdx-license-identifier: ?\(?{name}(?![\w.-])", 3) for name in TAGGED]
    return out + list(PLAIN)
