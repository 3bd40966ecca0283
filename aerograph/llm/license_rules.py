"""Signature rules for licence notices.

Patterns are written for texts in lower case whose words are joined by single
spaces, so ``BY-NC 4.0`` reads ``by nc 4 0``.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """One signature: a pattern tried only on texts that hold the keyword, a part of its every match."""

    keyword: str
    pattern: str
    label: str
    priority: int
    confidence: float


_VERSION = r" ?(?:v(?:ersion)? ?)?"
_ATTRIBUTION = r"creative commons attribution"
_NC, _SA, _ND = r" non ?commercial", r" share ?alike", r" no ?deriv(?:ative)?(?:s| works)?"
_CC_END = r"(?: \d \d)?(?: (?:international|unported|generic))?(?: public)?(?: licen[cs]e)?(?: \d \d)?"

# Licence label, text that every mention holds with the spaces around it, pattern of its name, SPDX identifier in words.
FAMILIES = [
    ("mit", " mit ", r"mit (?:x11 )?licen[cs]e", "mit"),
    ("apache-2", "apache", r"apache (?:software )?licen[cs]e (?:v(?:ersion)? ?)?2(?: 0)?", "apache 2 0"),
    ("apache-1.1", "apache", r"apache (?:software )?licen[cs]e (?:v(?:ersion)? ?)?1 1", "apache 1 1"),
    ("apache-1", "apache", r"apache (?:software )?licen[cs]e (?:v(?:ersion)? ?)?1 0", "apache 1 0"),
    ("gpl-2", "general public", r"(?:gnu )?general public licen[cs]e (?:v(?:ersion)? ?)?2(?: 0)?", "gpl 2 0"),
    ("gpl-3", "general public", r"(?:gnu )?general public licen[cs]e (?:v(?:ersion)? ?)?3(?: 0)?", "gpl 3 0"),
    ("gpl-2", " gpl", rf"(?:gnu )?gpl{_VERSION}2(?: 0)?", "gpl 2 0 only"),
    ("gpl-3", " gpl", rf"(?:gnu )?gpl{_VERSION}3(?: 0)?", "gpl 3 0 only"),
    ("lgpl-2", "library", r"(?:gnu )?library general public licen[cs]e (?:v(?:ersion)? ?)?2(?: 0)?", "lgpl 2 0"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public licen[cs]e (?:v(?:ersion)? ?)?2 1", "lgpl 2 1"),
    ("lgpl-3", "lesser", r"(?:gnu )?lesser general public licen[cs]e (?:v(?:ersion)? ?)?3(?: 0)?", "lgpl 3 0"),
    ("agpl-3", "affero", r"(?:gnu )?affero general public licen[cs]e (?:v(?:ersion)? ?)?3(?: 0)?", "agpl 3 0"),
    ("gfdl", "documentation", r"gnu free documentation licen[cs]e", "gfdl 1 3"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[cs]e (?:v(?:ersion)? ?)?1 1", "mpl 1 1"),
    ("mpl-2", "mozilla", r"mozilla public licen[cs]e (?:v(?:ersion)? ?)?2(?: 0)?", "mpl 2 0"),
    ("epl-1", "eclipse", r"eclipse public licen[cs]e (?:v(?:ersion)? ?)?1(?: 0)?", "epl 1 0"),
    ("epl-2", "eclipse", r"eclipse public licen[cs]e (?:v(?:ersion)? ?)?2(?: 0)?", "epl 2 0"),
    ("cddl", "and distribution", r"common development and distribution licen[cs]e", "cddl 1 0"),
    ("eupl", "union public", r"european union public licen[cs]e", "eupl 1 2"),
    ("bsd-2", "bsd", r"(?:2|two) clause bsd licen[cs]e", "bsd 2 clause"),
    ("bsd-3", "bsd", r"(?:3|three) clause bsd licen[cs]e", "bsd 3 clause"),
    ("bsd-4", "bsd", r"(?:4|four) clause bsd licen[cs]e", "bsd 4 clause"),
    ("bsd", "bsd", r"(?:new |simplified |modified )?bsd (?:style )?licen[cs]e", "0bsd"),
    ("isc", " isc ", r"isc licen[cs]e", "isc"),
    ("zlib", "zlib", r"zlib (?:libpng )?licen[cs]e", "zlib"),
    ("boost", "boost", r"boost software licen[cs]e(?: (?:v(?:ersion)? ?)?1 0)?", "bsl 1 0"),
    ("unlicense", "unlicense", r"the unlicense", "unlicense"),
    ("artistic-1", "artistic", r"artistic licen[cs]e (?:v(?:ersion)? ?)?1(?: 0)?", "artistic 1 0"),
    ("artistic-2", "artistic", r"artistic licen[cs]e (?:v(?:ersion)? ?)?2(?: 0)?", "artistic 2 0"),
    ("ofl-1.1", "open font", r"sil open font licen[cs]e", "ofl 1 1"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e", "postgresql"),
    ("psf-2", "python", r"python (?:software foundation )?licen[cs]e", "psf 2 0"),
    ("php-3", " php ", r"php licen[cs]e", "php 3 01"),
    ("ruby", " ruby ", r"ruby licen[cs]e", "ruby"),
    ("ms-pl", "microsoft", r"microsoft public licen[cs]e", "ms pl"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[cs]e", "ms rl"),
    ("ncsa", "illinois", r"university of illinois ncsa open source licen[cs]e", "ncsa"),
    ("odbl", "database", r"open (?:data commons open )?database licen[cs]e", "odbl 1 0"),
    ("odc-by", "commons attribution", r"open data commons attribution licen[cs]e", "odc by 1 0"),
    ("afl-3", "academic free", r"academic free licen[cs]e", "afl 3 0"),
    ("osl-3", "open software", r"open software licen[cs]e", "osl 3 0"),
    ("cecill", "cecill", r"cecill(?: free software)? licen[cs]e", "cecill 2 1"),
    ("cc0", "cc0", r"(?:creative commons )?cc0(?: 1 0)?(?: universal)?", "cc0 1 0"),
    ("cc-by", " by ", r"(?:cc|creative commons) by(?: licen[cs]e)?(?: \d \d)?(?! (?:nc|nd|sa))", "cc by 4 0"),
    ("cc-by-sa", " by sa ", r"(?:cc|creative commons) by sa(?: \d \d)?", "cc by sa 4 0"),
    ("cc-by-nd", " by nd ", r"(?:cc|creative commons) by nd(?: \d \d)?", "cc by nd 4 0"),
    ("cc-by-nc", " by nc ", r"(?:cc|creative commons) by nc(?: \d \d)?(?! (?:nd|sa))", "cc by nc 4 0"),
    ("cc-by-nc-sa", " by nc ", r"(?:cc|creative commons) by nc sa(?: \d \d)?", "cc by nc sa 4 0"),
    ("cc-by-nc-nd", " by nc ", r"(?:cc|creative commons) by nc nd(?: \d \d)?", "cc by nc nd 4 0"),
]

# Other usual names of the same licences: label, text that every mention holds, pattern.
OTHER_NAMES = [
    ("mit", " expat ", r"expat licen[cs]e"),
    ("lgpl-2.1", " lgpl", rf"(?:gnu )?lgpl{_VERSION}2 1"),
    ("lgpl-2", " lgpl", rf"(?:gnu )?lgpl{_VERSION}2(?: 0)?(?! 1)"),
    ("lgpl-3", " lgpl", rf"(?:gnu )?lgpl{_VERSION}3(?: 0)?"),
    ("agpl-3", " agpl", rf"(?:gnu )?agpl{_VERSION}3(?: 0)?"),
    *[(f"bsd-{n}", " bsd ", rf"bsd (?:{n}|{word}) clause(?: (?:new|revised|simplified|original)(?: or (?:old|revised))?)?(?: licen[cs]e)?")
      for n, word in ((2, "two"), (3, "three"), (4, "four"))],
    ("cc-by", "commons attribution", rf"{_ATTRIBUTION}(?!{_NC}|{_SA}|{_ND}){_CC_END}"),
    ("cc-by-sa", "commons attribution", rf"{_ATTRIBUTION}{_SA}{_CC_END}"),
    ("cc-by-nd", "commons attribution", rf"{_ATTRIBUTION}{_ND}{_CC_END}"),
    ("cc-by-nc", "commons attribution", rf"{_ATTRIBUTION}{_NC}(?!{_SA}|{_ND}){_CC_END}"),
    ("cc-by-nc-sa", "commons attribution", rf"{_ATTRIBUTION}{_NC}{_SA}{_CC_END}"),
    ("cc-by-nc-nd", "commons attribution", rf"{_ATTRIBUTION}{_NC}{_ND}{_CC_END}"),
    *[(label, "as published by the free software foundation",
       rf"(?:gnu )?{kind}general public licen[cs]e as published by the free software foundation (?:either )?version {version}")
      for label, kind, version in (
          ("gpl-2", "", "2"), ("gpl-3", "", "3"), ("lgpl-2", "library ", "2"), ("lgpl-2.1", "lesser ", "2 1"),
          ("lgpl-3", "lesser ", "3"), ("agpl-3", "affero ", "3"))],
]

_BSD = r"redistribution and use in source and binary forms with or without modification are permitted"
# Texts of licences that are given in full and often without a name.
BODIES = [
    Rule("permission is hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of "
         r"this software and associated documentation files", "mit", 5, 1.0),
    Rule("permission to use copy modify and", r"permission to use copy modify and(?: or)? distribute this software for any "
         r"purpose with or without fee is hereby granted", "isc", 5, 1.0),
    Rule("redistribution and use in source", _BSD, "bsd-2", 5, 1.0),
    Rule("redistribution and use in source", rf"{_BSD} .{{0,2000}}?neither the names? of", "bsd-3", 5, 1.0),
    Rule("all advertising materials", rf"{_BSD} .{{0,1500}}?all advertising materials mentioning .{{0,1000}}?neither the "
         r"names? of", "bsd-4", 6, 1.0),
]

# How a licence is cited, from the surest form to the bare name; {} stands for its name.
CITATIONS = [
    (r"(?:licen[cs]ed|released|distributed|published|provided|available) under (?:the )?(?:terms of (?:the )?)?{}",
     4, 1.0),
    (r"(?:use|redistribution|work|software) (?:is|are) (?:subject to|governed by) (?:the )?(?:terms of (?:the )?)?{}",
     3, 0.9),
    (r"(?:see|read|accept|under) (?:the )?{}", 2, 0.8),
    (r"{}", 1, 0.6),
]

BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def signature_rules() -> list[Rule]:
    """All rules in order: SPDX tags, then every form of citation of every licence, bodies, rights reserved."""
    tags = [Rule("spdx", rf"spdx license identifier {spdx}", label, 5, 1.0) for label, _, _, spdx in FAMILIES]
    cited = [Rule(keyword, form.format(name), label, priority, confidence)
             for form, priority, confidence in CITATIONS
             for label, keyword, name in [*(f[:3] for f in FAMILIES), *OTHER_NAMES]]
    reserved = [Rule("rights reserved", r"(?:copyright (?:c )?(?:\d{4} )?.{0,80}?)?all rights reserved", "all-rights-reserved",
                     2, 0.7)]
    return tags + cited + BODIES + reserved
