"""Find license notices in text with ordered signature rules.

Text is reduced to lower-case words joined by single spaces.  Each rule has a
keyword, a regular expression over such text, a label and a priority.  A keyword
is one or more words, of which the last may be cut short if it isn't the only
one.  Only texts with a rule's keyword are searched with its expression.  Where
detections overlap, one that lies inside another of the same or a higher
priority is suppressed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Separates words: ASCII characters other than digits and letters.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Signature:
    """``pattern`` matches whole words of normalised text; ``phrase`` marks plain
    phrases whose every occurrence counts, whatever surrounds it."""

    label: str
    keyword: str
    pattern: str
    priority: int
    phrase: bool = False


#: Phrases that always count as a notice, with their labels.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)

#: Hand-written notices: label, keyword, expression, priority.
NOTICES = (
    ("mit", "mit", r"mit licen[sc]e", 20),
    ("mit", "permission", r"permission is hereby granted free of charge to any person obtaining a copy", 40),
    ("mit", "expat", r"expat licen[sc]e", 20),
    ("isc", "permission", r"permission to use copy modify and or distribute this software for any purpose", 40),
    ("isc", "isc", r"isc licen[sc]e", 20),
    ("bsd", "bsd", r"bsd licen[sc]e", 10),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification", 40),
    ("bsd-2-clause", "bsd", r"(?:simplified|freebsd|2 clause|two clause) bsd(?: licen[sc]e)?", 30),
    ("bsd-2-clause", "clause", r"bsd 2 clause(?: licen[sc]e)?", 30),
    ("bsd-3-clause", "bsd", r"(?:new|modified|revised|3 clause|three clause) bsd(?: licen[sc]e)?", 30),
    ("bsd-3-clause", "clause", r"bsd 3 clause(?: licen[sc]e)?", 30),
    ("bsd-4-clause", "bsd", r"(?:original|4 clause|four clause) bsd(?: licen[sc]e)?", 30),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software", 40),
    ("0bsd", "0bsd", r"0bsd", 20),
    ("apache", "apache", r"apache licen[sc]e", 10),
    ("apache-1.1", "apache", r"apache (?:software )?licen[sc]e (?:version |v ?)?1 1", 30),
    ("apache-2", "apache", r"(?:the )?apache (?:software )?licen[sc]e (?:version |v ?)?2(?: 0)?", 30),
    ("apache-2", "apache", r"apache 2(?: 0)?(?: licen[sc]e)?", 20),
    ("apache-2", "apache", r"www apache org licenses license 2 0", 30),
    ("gpl", "gpl", r"gpl", 5),
    ("gpl", "gnu", r"gnu general public licen[sc]e", 10),
    ("lgpl", "lgpl", r"lgpl", 5),
    ("lgpl", "gnu", r"gnu (?:lesser|library) general public licen[sc]e", 15),
    ("agpl", "agpl", r"agpl", 5),
    ("agpl", "affero", r"(?:gnu )?affero general public licen[sc]e", 15),
    ("gfdl", "gfdl", r"gfdl", 5),
    ("gfdl", "documentation", r"gnu free documentation licen[sc]e", 15),
    ("mpl", "mozilla", r"mozilla public licen[sc]e", 10),
    ("epl", "eclipse", r"eclipse public licen[sc]e", 10),
    ("cddl", "cddl", r"cddl", 5),
    ("cddl", "distribution", r"common development and distribution licen[sc]e", 15),
    ("artistic", "artistic", r"(?:perl )?artistic licen[sc]e", 10),
    ("artistic-2", "artistic", r"artistic licen[sc]e (?:version )?2(?: 0)?", 20),
    ("boost", "boost", r"boost software licen[sc]e(?: version 1(?: 0)?)?", 20),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e", 20),
    ("zlib", "altered", r"altered source versions must be plainly marked as such", 40),
    ("unlicense", "unlicense", r"(?:the )?unlicense", 20),
    ("unlicense", "unencumbered", r"free and unencumbered software released into the public domain", 40),
    ("public-domain", "public domain", r"(?:dedicated to|released into|placed in|in) the public domain", 20),
    ("wtfpl", "wtfpl", r"wtfpl", 20),
    ("wtfpl", "what the", r"do what the fuck you want to public licen[sc]e", 30),
    ("postgresql", "postgresql", r"postgresql licen[sc]e", 20),
    ("python", "python", r"python software foundation licen[sc]e(?: version 2)?", 20),
    ("php", "php", r"php licen[sc]e(?: version 3(?: 01)?)?", 20),
    ("ruby", "ruby", r"ruby licen[sc]e", 20),
    ("openssl", "openssl", r"openssl licen[sc]e", 20),
    ("ofl", "open font", r"sil open font licen[sc]e(?: version 1 1)?", 20),
    ("odbl", "open database", r"open database licen[sc]e", 20),
    ("eupl", "european union", r"european union public licen[sc]e", 20),
    ("eupl", "eupl", r"eupl", 5),
    ("ms-pl", "microsoft", r"microsoft public licen[sc]e", 20),
    ("cc", "creative commons", r"creative commons licen[sc]e", 10),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?", 20),
    ("cc0", "creative commons", r"creative commons zero", 20),
    ("proprietary", "all rights", r"all rights reserved", 10),
    ("proprietary", "proprietary", r"proprietary and confidential", 10),
    ("mit", "substantial portions", r"(?:the )?above copyright notice and this permission notice shall be included in all copies or substantial portions of the software", 40),
    ("mit-0", "mit", r"mit no attribution", 30),
    ("x11", "x11", r"x11 licen[sc]e", 20),
    ("x11", "x consortium", r"except as contained in this notice the name of the x consortium shall not be used", 40),
    ("isc", "disclaims", r"the author disclaims all warranties with regard to this software", 40),
    ("bsd-3-clause", "endorse", r"may be used to endorse or promote products derived from this software without specific prior written permission", 40),
    ("bsd-3-clause-clear", "patent", r"no express or implied licenses to any party s patent rights are granted by this license", 40),
    ("bsd-1-clause", "bsd", r"(?:1 clause|one clause) bsd(?: licen[sc]e)?", 30),
    ("bsd-source-code", "bsd", r"bsd source code attribution", 30),
    ("apache-1.0", "apache", r"apache (?:software )?licen[sc]e (?:version |v ?)?1 0", 30),
    ("apache-1.0", "apache group", r"this product includes software developed by the apache group", 40),
    ("apache-1.1", "apache software", r"this product includes software developed by the apache software foundation", 30),
    ("apache-2", "licensed under", r"licensed under the apache licen[sc]e (?:version )?2(?: 0)?", 35),
    ("apache-2", "compliance", r"you may not use this file except in compliance with the license", 40),
    ("apache-2", "as is", r"as is basis without warranties or conditions of any kind either express or implied", 30),
    ("gpl", "redistribute it", r"you can redistribute it and or modify it under the terms of the gnu general public licen[sc]e", 20),
    ("gpl", "received a", r"received a copy of the gnu general public licen[sc]e along with this program", 25),
    ("gpl-classpath-exception", "classpath", r"classpath exception", 30),
    ("gpl-classpath-exception", "linking this", r"linking this library statically or dynamically with other modules is making a combined work", 40),
    ("gcc-exception", "gcc runtime", r"gcc runtime library exception", 40),
    ("font-exception", "font exception", r"font exception", 20),
    ("linux-syscall-note", "syscall", r"linux syscall note", 30),
    ("lgpl", "lesser", r"you should have received a copy of the gnu lesser general public licen[sc]e", 25),
    ("agpl", "remote network", r"remote network interaction use with the gnu general public licen[sc]e", 30),
    ("gfdl", "invariant", r"with no invariant sections no front cover texts and no back cover texts", 40),
    ("mpl-2", "mozilla", r"this source code form is subject to the terms of the mozilla public licen[sc]e(?: v 2 0)?", 40),
    ("mpl-2", "incompatible", r"incompatible with secondary licenses as defined by the mozilla public licen[sc]e", 40),
    ("mpl-1.1", "contents of this", r"the contents of this file are subject to the mozilla public licen[sc]e version 1 1", 40),
    ("npl", "netscape", r"netscape public licen[sc]e", 20),
    ("spl", "sun public", r"sun public licen[sc]e", 20),
    ("cpl", "common public", r"common public licen[sc]e(?: version 1 0)?", 20),
    ("ipl", "ibm public", r"ibm public licen[sc]e", 20),
    ("epl", "accompanying", r"this program and the accompanying materials are made available under the terms of the eclipse public licen[sc]e", 30),
    ("edl", "eclipse distribution", r"eclipse distribution licen[sc]e", 20),
    ("cddl-1.0", "cddl", r"cddl (?:version )?1 0", 30),
    ("cddl-1.1", "cddl", r"cddl (?:version )?1 1", 30),
    ("cpal", "common public attribution", r"common public attribution licen[sc]e", 30),
    ("cpol", "code project", r"code project open licen[sc]e", 20),
    ("artistic-1", "artistic", r"artistic licen[sc]e (?:version )?1(?: 0)?", 20),
    ("perl", "same terms", r"under the same terms as perl(?: itself)?", 30),
    ("boost", "boost", r"distributed under the boost software licen[sc]e", 30),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented", 40),
    ("libpng", "libpng", r"libpng licen[sc]e", 20),
    ("bzip2", "bzip2", r"bzip2 licen[sc]e", 20),
    ("info-zip", "info zip", r"info zip licen[sc]e", 20),
    ("ijg", "independent jpeg", r"this software is based in part on the work of the independent jpeg group", 40),
    ("libtiff", "libtiff", r"libtiff licen[sc]e", 20),
    ("freetype", "freetype", r"freetype (?:project )?licen[sc]e", 20),
    ("freetype", "portions of", r"portions of this software are copyright \w+ the freetype project", 40),
    ("imagemagick", "imagemagick", r"imagemagick licen[sc]e", 20),
    ("curl", "curl", r"curl licen[sc]e", 20),
    ("openssl", "openssl", r"this product includes software developed by the openssl project", 40),
    ("ssleay", "eric young", r"this product includes cryptographic software written by eric young", 40),
    ("openldap", "openldap", r"openldap public licen[sc]e", 20),
    ("ntp", "ntp", r"ntp licen[sc]e", 20),
    ("hpnd", "historical permission", r"historical permission notice and disclaimer", 30),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa open source licen[sc]e", 20),
    ("llvm-exception", "llvm exception", r"llvm exceptions?", 30),
    ("w3c", "w3c", r"w3c software (?:notice and )?(?:document )?licen[sc]e", 20),
    ("unicode", "unicode", r"unicode (?:inc )?licen[sc]e(?: agreement)?", 20),
    ("icu", "icu", r"icu licen[sc]e", 20),
    ("python", "psf", r"psf licen[sc]e(?: agreement)?", 20),
    ("python", "psf", r"psf licen[sc]e agreement for python", 30),
    ("cnri-python", "cnri", r"cnri (?:open source )?licen[sc]e agreement", 30),
    ("zpl", "zope", r"zope public licen[sc]e", 20),
    ("tcl", "tcl", r"tcl tk licen[sc]e", 20),
    ("vim", "vim", r"vim licen[sc]e", 20),
    ("latex", "latex project", r"latex project public licen[sc]e", 20),
    ("lppl", "lppl", r"lppl", 5),
    ("qpl", "q public", r"q public licen[sc]e", 20),
    ("sleepycat", "sleepycat", r"sleepycat licen[sc]e", 20),
    ("rpl", "reciprocal", r"reciprocal public licen[sc]e", 20),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[sc]e", 20),
    ("osl", "open software", r"open software licen[sc]e(?: version)?(?: 3 0)?", 20),
    ("afl", "academic free", r"academic free licen[sc]e(?: version)?(?: 3 0)?", 20),
    ("ecl", "educational community", r"educational community licen[sc]e", 20),
    ("apsl", "apple public", r"apple public source licen[sc]e", 20),
    ("nasa", "nasa open", r"nasa open source agreement", 20),
    ("upl", "universal permissive", r"universal permissive licen[sc]e", 20),
    ("blueoak", "blue oak", r"blue oak model licen[sc]e", 20),
    ("mulan", "mulan", r"mulan (?:permissive software|psl) ?(?:licen[sc]e)?", 20),
    ("cecill", "cecill", r"cecill(?: b| c)?(?: licen[sc]e)?", 20),
    ("cecill", "contrat", r"contrat de licence de logiciel libre cecill", 30),
    ("eupl", "licensed under", r"licensed under the eupl", 20),
    ("beerware", "beer ware", r"the beer ware licen[sc]e", 30),
    ("jquery", "jquery", r"jquery org licen[sc]e", 20),
    ("json", "good not", r"the software shall be used for good not evil", 40),
    ("sspl", "server side public", r"server side public licen[sc]e", 30),
    ("busl", "business source", r"business source licen[sc]e(?: 1 1)?", 30),
    ("elastic", "elastic licen", r"elastic licen[sc]e(?: 2 0)?", 30),
    ("commons-clause", "commons clause", r"commons clause", 30),
    ("polyform", "polyform", r"polyform (?:noncommercial|small business|shield|strict|perimeter) licen[sc]e", 30),
    ("prosperity", "prosperity", r"prosperity public licen[sc]e", 30),
    ("parity", "parity public", r"parity public licen[sc]e", 30),
    ("hippocratic", "hippocratic", r"hippocratic licen[sc]e", 30),
    ("openrail", "responsible ai", r"responsible ai licen[sc]e", 30),
    ("openrail", "openrail", r"(?:creativeml |bigscience )?openrail(?: m)?(?: licen[sc]e)?", 30),
    ("odc-by", "open data", r"open data commons attribution licen[sc]e", 30),
    ("odbl", "open data", r"open data commons open database licen[sc]e", 30),
    ("pddl", "public domain dedication", r"public domain dedication and licen[sc]e", 30),
    ("cdla", "community data", r"community data licen[sc]e agreement", 30),
    ("ogl-uk", "open government", r"open government licen[sc]e", 20),
    ("etalab", "licence ouverte", r"licence ouverte(?: open licence)?", 20),
    ("dl-de", "datenlizenz", r"datenlizenz deutschland", 20),
    ("cc", "creative commons", r"this work is licensed under a creative commons", 15),
    ("cc", "lizenziert", r"lizenziert unter einer creative commons", 15),
    ("cc0", "no copyright", r"no copyright reserved cc0", 30),
    ("cc0", "affirmer", r"affirmer hereby overtly fully permanently irrevocably and unconditionally waives", 40),
    ("cc-pdm", "public domain mark", r"public domain mark", 20),
    ("free-art", "free art", r"free art licen[sc]e", 20),
    ("free-art", "licence art", r"licence art libre", 20),
    ("against-drm", "against drm", r"against drm licen[sc]e", 20),
    ("ofl", "reserved font", r"with reserved font name", 30),
    ("ubuntu-font", "ubuntu font", r"ubuntu font licen[sc]e", 20),
    ("bitstream-vera", "bitstream vera", r"bitstream vera (?:fonts )?copyright", 20),
    ("public-domain", "author has", r"(?:the )?author has dedicated (?:this|the) work to the public domain", 40),
    ("public-domain", "no rights", r"no rights reserved", 10),
    ("public-domain", "gemeinfrei", r"(?:ist|sind) gemeinfrei", 10),
    ("proprietary", "tous droits", r"tous droits réservés", 10),
    ("proprietary", "alle rechte", r"alle rechte vorbehalten", 10),
    ("proprietary", "todos los", r"todos los derechos reservados", 10),
    ("proprietary", "unauthorized", r"unauthorized copying of this (?:file|software) via any medium is strictly prohibited", 40),
    ("proprietary", "no part", r"no part of this (?:publication|book|work) may be reproduced", 30),
    ("proprietary", "reproduction", r"reproduction in whole or in part without (?:written )?permission is prohibited", 30),
    ("proprietary", "trade secret", r"contains trade secrets? and confidential information", 30),
    ("eula", "end user", r"end user licen[sc]e agreement", 20),
    ("shareware", "shareware", r"this (?:program|software) is shareware", 20),
    ("freeware", "freeware", r"this (?:program|software) is freeware", 20),
    ("non-commercial", "non commercial", r"for non commercial use only", 20),
    ("non-commercial", "personal use", r"free for personal use(?: only)?", 20),
    ("academic", "academic", r"for academic (?:and research )?(?:use|purposes) only", 20),
)

#: Families whose notices name a version: label, keyword, name, versions.
VERSIONED = (
    ("gpl", "general public", r"gnu general public licen[sc]e", ("1", "2", "3")),
    ("gpl", "gpl", r"(?:gnu )?gpl", ("1", "2", "3")),
    ("lgpl", "general public", r"gnu (?:lesser|library) general public licen[sc]e", ("2", "2.1", "3")),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl", ("2", "2.1", "3")),
    ("agpl", "affero", r"(?:gnu )?affero general public licen[sc]e", ("1", "3")),
    ("agpl", "agpl", r"(?:gnu )?agpl", ("1", "3")),
    ("gfdl", "documentation", r"gnu free documentation licen[sc]e", ("1.1", "1.2", "1.3")),
    ("mpl", "mozilla", r"mozilla public licen[sc]e", ("1.0", "1.1", "2")),
    ("mpl", "mpl", r"mpl", ("1.0", "1.1", "2")),
    ("epl", "eclipse", r"eclipse public licen[sc]e", ("1", "2")),
    ("eupl", "european union", r"european union public licen[sc]e", ("1.1", "1.2")),
)

#: Creative Commons conditions: short and long name.
CONDITIONS = (
    ("by", "attribution"),
    ("by-sa", "attribution share ?alike"),
    ("by-nd", "attribution no ?deriv(?:ative)?s?"),
    ("by-nc", "attribution non ?commercial"),
    ("by-nc-sa", "attribution non ?commercial share ?alike"),
    ("by-nc-nd", "attribution non ?commercial no ?deriv(?:ative)?s?"),
)

CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def signatures() -> list[Signature]:
    """All rules, phrases first, then by falling priority."""
    rules = [Signature(label, phrase, phrase, 100, phrase=True) for phrase, label in PHRASES]
    rules += [Signature(*notice) for notice in NOTICES]
    spaced = lambda version: version.replace(".", " ")
    for label, keyword, name, versions in VERSIONED:
        for version in versions:
            zero = "" if "." in version else "(?: 0)?"
            rules.append(Signature(f"{label}-{version}", keyword, rf"{name}(?: as published by the free software foundation)?(?: either)? (?:version |v ?)?{spaced(version)}{zero}", 30))
            rules.append(Signature(f"{label}-{version}-or-later", keyword, rf"{name}(?: as published by the free software foundation)?(?: either)? (?:version |v ?)?{spaced(version)}{zero} (?:or (?:at your option )?any later|or later)(?: version)?", 35))
    for short, name in CONDITIONS:
        code = short.replace("-", " ")
        rules.append(Signature(f"cc-{short}", "cc by", rf"cc {code}", 20 + len(short)))
        rules.append(Signature(f"cc-{short}", "creative commons", rf"creative commons {name}", 20 + len(short)))
        for version in CC_VERSIONS:
            rules.append(Signature(f"cc-{short}-{version}", "cc by", rf"cc {code} {spaced(version)}", 40 + len(short)))
            rules.append(Signature(f"cc-{short}-{version}", "creative commons", rf"creative commons {name}(?: international| unported)? {spaced(version)}(?: international| unported)?(?: licen[sc]e)?", 40 + len(short)))
            rules.append(Signature(f"cc-{short}-{version}", "creativecommons", rf"creativecommons org licenses {code} {spaced(version)}", 40 + len(short)))
    identifiers = sorted({r.label for r in rules})
    rules += [Signature(label, "spdx", rf"spdx license identifier {label.replace('-', ' ').replace('.', ' ')}", 60) for label in identifiers]
    return sorted(rules, key=lambda r: -r.priority)


def _words(space_joined: Column) -> Column:
    """Number of words in text where a space stands behind each word."""
    return F.length(space_joined) - F.length(F.replace(space_joined, F.lit(" "), F.lit("")))


def _places(text: Column, pattern: Column) -> Column:
    """Word ranges (start, end) of all matches.  ``text`` has one space before
    and one behind each word; a match starts behind a space and ends before one."""
    whole = F.concat(F.lit("(?<= )(?:"), pattern, F.lit(")(?= )"))
    found = F.regexp_extract_all(text, whole, F.lit(0))
    before = F.split(text, whole)
    step = lambda done, i: F.struct(
        (done["at"] + _words(F.get(before, i)) + _words(F.get(found, i))).cast("int").alias("at"),
        F.array_append(
            done["places"],
            F.struct(
                (done["at"] + _words(F.get(before, i)) - 1).cast("int").alias("start"),
                (done["at"] + _words(F.get(before, i)) + _words(F.get(found, i))).cast("int").alias("end"),
            ),
        ).alias("places"),
    )
    start = F.expr("struct(0 as at, cast(array() as array<struct<start:int,end:int>>) as places)")
    return F.when(F.size(found) > 0, F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), start, step)["places"]).otherwise(
        F.expr("cast(array() as array<struct<start:int,end:int>>)")
    )


def scan_licenses(docs: DataFrame, rules: list[Signature] | None = None) -> DataFrame:
    """``docs`` with ``n_words`` and ``detections``: an array of (start, end,
    label, priority, phrase) in text order, as word positions from 0.

    Phrases are never suppressed.  Of equal ranges the higher priority stays,
    then the first label.  NULL and empty texts have no words or detections.
    """
    rules = signatures() if rules is None else rules
    by_keyword: dict[str, list[Signature]] = {}
    for rule in rules:
        by_keyword.setdefault(rule.keyword, []).append(rule)
    literal = lambda r: F.struct(F.lit(r.pattern).alias("pattern"), F.lit(r.label).alias("label"), F.lit(r.priority).alias("priority"), F.lit(r.phrase).alias("phrase"))
    by_word: dict[str, list[Column]] = {}
    for keyword, own in by_keyword.items():
        gate = F.struct(F.lit(f" {keyword}").alias("keyword"), F.array(*map(literal, own)).alias("rules"))
        by_word.setdefault(keyword.split()[0], []).append(gate)
    made = F.create_map(*[c for word, gates in by_word.items() for c in (F.lit(word), F.array(*gates))])
    lower = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), UPPER, LOWER)
    # One space before the first word and one behind each word.
    padded = F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")), NOT_WORD, " ")
    searched = docs.drop("n_words", "detections").withColumn("__words", padded)

    def detect(rule: Column) -> Column:
        return F.transform(
            _places(F.col("__words"), rule["pattern"]),
            lambda p: F.struct(p["start"].alias("start"), (-p["end"]).alias("back"), (-rule["priority"]).alias("rank"), rule["label"].alias("label"), rule["phrase"].alias("phrase")),
        )

    # One pass over the words finds those that keywords start with; only their keywords are looked for.
    starts = F.array_intersect(F.split("__words", " "), F.array(*map(F.lit, by_word)))
    near = F.flatten(F.transform(starts, lambda word: made[word]))
    gated = F.flatten(F.transform(F.filter(near, lambda k: F.contains(F.col("__words"), k["keyword"])), lambda k: k["rules"]))
    every = F.array_sort(F.array_distinct(F.flatten(F.transform(gated, detect))))
    # In this order a range can only lie inside one that came before it, so one
    # pass suffices; `open` has those that reach beyond the current start.
    keep = lambda done, d: F.when(
        d["phrase"] | ~F.exists(done["open"], lambda o: (o["back"] <= d["back"]) & (o["rank"] <= d["rank"])),
        F.struct(
            F.array_append(done["kept"], d).alias("kept"),
            F.array_append(F.filter(done["open"], lambda o: -o["back"] > d["start"]), F.struct(d["back"].alias("back"), d["rank"].alias("rank"))).alias("open"),
        ),
    ).otherwise(done)
    detection = "struct<start:int,back:int,rank:int,label:string,phrase:boolean>"
    start = F.expr(f"struct(cast(array() as array<{detection}>) as kept, cast(array() as array<struct<back:int,rank:int>>) as open)")
    kept = F.when(F.size(every) > 0, F.aggregate(every, start, keep)["kept"]).otherwise(F.expr(f"cast(array() as array<{detection}>)"))
    shown = F.transform(
        kept,
        lambda d: F.struct(d["start"].alias("start"), (-d["back"]).alias("end"), d["label"].alias("label"), (-d["rank"]).alias("priority"), d["phrase"].alias("phrase")),
    )
    return searched.withColumn("n_words", (_words(F.col("__words")) - 1).cast("long")).withColumn("detections", shown).drop("__words")
