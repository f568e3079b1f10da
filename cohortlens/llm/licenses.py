"""Licences that documents name or contain, recognised sentence by sentence.

Each sentence is normalised to lower-case words and mapped to the identifiers of the known
licence sentences in it. The identifiers of a document, in order, are then matched against ordered
rules: longer sequences come first, so a text with the three BSD conditions is not taken
for the two-clause licence. Identifiers that a rule has used are not used again.

Licences are named by their SPDX identifiers. Documents without any word that licence sentences
need are passed over by one search, the others are read whole. A null text, or one without
licence sentences, has no licences. Rows that repeat a document get the same answer each, and
an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from cohortlens.llm.stages import documents

#: Every known sentence holds one of these; only ``or-later``, which adds to another sentence, need not.
CUE = (
    r"(?i)licen[cs]|permission|redistribut|rights[^a-z0-9]+reserved|warrant|public[^a-z0-9]+domain|copyright|spdx"
    r"|creative[^a-z0-9]+commons|cc[^a-z0-9]+by|cc0|bsd|gpl|apache|mpl|epl|wtfpl|beer[^a-z0-9]*ware|provided[^a-z0-9]+as[^a-z0-9]+is|nor[^a-z0-9]+the[^a-z0-9]+names[^a-z0-9]+of"
)

#: Known licence sentences: identifier and a phrase that its normalised words hold. Where a
#: phrase has a group, the group is the version and part of the identifier.
SENTENCES = (
    ("spdx", r"spdx license identifier ([a-z0-9 ]+?)(?= or (?!later)| and | with |$)"),
    ("spdx", r"(?<=spdx license identifier) .*?(?: or (?!later)| and )([a-z0-9 ]+?)(?= or (?!later)| and | with |$)"),
    ("mit-grant", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit-notice", r"copyright notice and this permission notice shall be included in all copies"),
    ("isc-grant", r"permission to use copy modify and or distribute this software for any purpose"),
    ("as-is", r"provided as is (?:without|and)"),
    ("bsd-redistribute", r"redistribution and use in source and binary forms"),
    ("bsd-source", r"redistributions of source code must retain"),
    ("bsd-binary", r"redistributions in binary form must reproduce"),
    ("bsd-endorse", r"neither the name of .* nor the names of"),
    ("or-later", r"or at your option any later version|or later$"),
    ("agpl", r"\bagpl ?(?:version )?v? ?(\d(?: \d)?)"),
    ("lgpl", r"\blgpl ?(?:version )?v? ?(\d(?: \d)?)"),
    ("gpl", r"\bgpl ?(?:version )?v? ?(\d(?: \d)?)"),
    ("apache", r"\b(?:apache|asl) (?:v ?)?(\d \d)\b"),
    ("mozilla", r"\bmpl ?v? ?(\d \d)\b"),
    ("agpl", r"gnu affero general public license(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?(\d(?: \d)?)?"),
    ("lgpl", r"gnu (?:lesser|library) general public license(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?(\d(?: \d)?)?"),
    ("gpl", r"gnu general public license(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?(\d(?: \d)?)?"),
    ("apache", r"apache license(?: version)? ?(\d(?: \d)?)?"),
    ("mozilla", r"mozilla public license(?: version| v)? ?(\d(?: \d)?)?"),
    ("creative-commons", r"(?:creative commons|\bcc) (by(?: nc| sa| nd)*(?: \d \d)?)"),
    ("cc0", r"\bcc0\b|dedicated .* to the public domain"),
    ("mit", r"\b(?:mit|expat) license"),
    ("bsd", r"\b([234]) clause bsd license|bsd ([234]) clause|(?:new|modified|revised)( )bsd license|(?:simplified|freebsd)() license"),
    ("rights-reserved", r"all rights reserved"),
)

#: Other licences that a sentence names: SPDX identifier, {} being the version, and phrase.
NAMED = (
    ("0BSD", r"\b(?:zero clause bsd|0bsd|bsd zero clause)"),
    ("AFL-{}", r"academic free license(?: version| v)? ?(\d \d)?"),
    ("Artistic-{}", r"artistic license(?: version| v)? ?(\d \d)?"),
    ("Beerware", r"beer ?ware license|\bbeer ?ware\b"),
    ("BSL-1.0", r"boost software license"),
    ("BUSL-{}", r"business source license(?: version| v)? ?(\d \d)?"),
    ("CDDL-{}", r"common development and distribution license(?: version| v| cddl)* ?(\d \d)?"),
    ("CECILL-{}", r"cecill (?:free software )?license(?: agreement)?(?: version| v)? ?(\d \d)?"),
    ("CPL-{}", r"common public license(?: version| v)? ?(\d \d)?"),
    ("ECL-{}", r"educational community license(?: version| v)? ?(\d \d)?"),
    ("Elastic-{}", r"elastic license(?: version| v)? ?(\d(?: \d)?)?"),
    ("EPL-{}", r"(?:eclipse public license(?: version| v)? ?|\bepl v?)(\d \d)?"),
    ("EUPL-{}", r"european union public licen[sc]e(?: eupl)?(?: version| v)? ?(\d \d)?"),
    ("GFDL-{}", r"gnu free documentation license(?: version| v)? ?(\d \d)?"),
    ("IPL-{}", r"ibm public license(?: version| v)? ?(\d \d)?"),
    ("JSON", r"shall be used for good not evil"),
    ("LPPL-{}", r"latex project public license(?: version| v)? ?(\d \d[a-c]?)?"),
    ("MS-PL", r"microsoft public license"),
    ("MS-RL", r"microsoft reciprocal license"),
    ("MulanPSL-{}", r"mulan psl ?v? ?(\d)?"),
    ("NCSA", r"university of illinois ncsa open source license"),
    ("ODbL-{}", r"open (?:data commons open )?database license(?: odbl)?(?: version| v)? ?(\d \d)?"),
    ("ODC-By-{}", r"open data commons attribution license(?: version| v)? ?(\d \d)?"),
    ("OFL-{}", r"sil open font license(?: version| v)? ?(\d \d)?"),
    ("OSL-{}", r"open software license(?: version| v)? ?(\d \d)?"),
    ("OpenSSL", r"openssl license"),
    ("PDDL-{}", r"public domain dedication and license(?: version| v)? ?(\d \d)?"),
    ("PHP-{}", r"\bphp license(?: version| v)? ?(\d \d+)?"),
    ("PostgreSQL", r"postgresql license"),
    ("PSF-{}", r"python software foundation license(?: version| v)? ?(\d)?"),
    ("QPL-{}", r"q public license(?: version| v)? ?(\d \d)?"),
    ("Ruby", r"\bruby (?:s )?license"),
    ("SSPL-{}", r"server side public license(?: version| v)? ?(\d)?"),
    ("Unlicense", r"\bunlicense\b|free and unencumbered software released into the public domain"),
    ("UPL-{}", r"universal permissive license(?: version| v)? ?(\d \d)?"),
    ("Vim", r"\bvim license"),
    ("WTFPL", r"\bwtfpl\b|do what the fuck you want to public license"),
    ("X11", r"\bx11 license"),
    ("ZPL-{}", r"zope public license(?: version| v)? ?(\d \d)?"),
    ("Zlib", r"\bzlib license|\bzlib libpng license"),
)

#: Ordered rules: a sequence of identifiers, written as a pattern over ``identifier:version;``,
#: and the licence that it stands for; {} is the version.
RULES = (
    (r"bsd-redistribute:;bsd-source:;bsd-binary:;bsd-endorse:;(?:as-is:;)?", "BSD-3-Clause"),
    (r"bsd-redistribute:;bsd-source:;bsd-binary:;(?:as-is:;)?", "BSD-2-Clause"),
    (r"mit-grant:;(?:mit-notice:;)?(?:as-is:;)?", "MIT"),
    (r"isc-grant:;(?:as-is:;)?", "ISC"),
    (r"agpl:([^;]*);or-later:;", "AGPL-{}-or-later"),
    (r"lgpl:([^;]*);or-later:;", "LGPL-{}-or-later"),
    (r"\bgpl:([^;]*);or-later:;", "GPL-{}-or-later"),
    (r"agpl:([^;]*);", "AGPL-{}"),
    (r"lgpl:([^;]*);", "LGPL-{}"),
    (r"\bgpl:([^;]*);", "GPL-{}"),
    (r"apache:([^;]*);", "Apache-{}"),
    (r"mozilla:([^;]*);", "MPL-{}"),
    (r"creative-commons:([^;]*);", "CC-{}"),
    (r"cc0:;", "CC0-1.0"),
    (r"\bmit:;(?:as-is:;)?", "MIT"),
    (r"\bbsd:([234]);", "BSD-{}-Clause"),
    (r"rights-reserved:;", "All rights reserved"),
)

_SENTENCES = [(name, re.compile(phrase)) for name, phrase in SENTENCES + NAMED]
_RULES = [(re.compile(pattern), name) for pattern, name in RULES]
#: Spelling of the identifiers that SPDX lines may give in any case.
_SPELLED = ("MIT", "ISC", "Apache-", "CC-BY", "CC0-1.0", "BSD-", "-Clause", *(name.removesuffix("{}") for name, _ in NAMED))
#: A sentence ends at a mark before white space, or at an empty line; single line breaks are spaces.
_END = re.compile(r"(?<!dentifier)[.!?:;](?=\s|$)|\n\s*\n|\n(?=\s*[-*#/]*\s*[A-Z])")


def sentence_ids(text: str) -> list[str]:
    """Identifiers of the known licence sentences of a text, in order, each as ``identifier:version``."""
    found = []
    for sentence in _END.split(text):
        words = " ".join(re.findall(r"[a-z0-9]+", sentence.lower())).replace("licence", "license")
        here = []
        spdx = words.startswith("spdx license identifier ")
        for name, phrase in _SENTENCES:
            # An SPDX line says everything itself.
            for match in phrase.finditer(words) if not spdx or name == "spdx" else ():
                version = next((x for x in match.groups() if x is not None), "")
                if name == "bsd":
                    version = version.strip() or ("3" if version else "2")
                here.append((match.start(), f"{name}:{version.strip()}"))
        for _, name in sorted(here):
            if found or name != "or-later:":
                found.append(name)
    return found


def _named(name: str, version: str) -> str:
    """An SPDX identifier; a version of one number ends in .0 where others of its kind do."""
    version = re.sub(r"(\d) (\d)", r"\1.\2", version)
    if re.fullmatch(r"\d", version) and re.match("A?GPL|LGPL|Apache|MPL|Elastic", name):
        version += ".0"
    return name.format(version.upper() if name.startswith("CC-") else version).replace(" ", "-").replace("--", "-").rstrip("-")


def _spdx(words: str) -> str:
    """The identifier of an SPDX line from its lower-case words."""
    out = re.sub(r"(\d) (\d)", r"\1.\2", words).replace(" ", "-")
    out = re.sub(r"^(cc|[al]?gpl|mpl|epl|eupl)\b|\b(?:by|nc|sa|nd)\b", lambda x: x[0].upper(), out)
    for name in _SPELLED:
        out = re.sub(rf"(?i)(?<![a-z0-9]){re.escape(name)}" if name[0] != "-" else f"(?i){name}", name, out)
    return out


def licence_names(identifiers: list[str]) -> list[str]:
    """The licences that a sequence of sentence identifiers stands for, in order of the rules."""
    rest, found = "".join(f"{x};" for x in identifiers), []
    found += [_spdx(x) for x in re.findall(r"(?<![\w-])spdx:([^;]*);", rest)]
    for pattern, name in _RULES:
        for match in pattern.finditer(rest):
            found.append(_named(name, match[1] if match.groups() else ""))
        rest = pattern.sub("|", rest)
    named = dict(NAMED)
    found += [_named(name, version) for name, version in re.findall(r"([^;|:]+):([^;]*);", rest) if name in named]
    return list(dict.fromkeys(found))


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = batch.column("text")
        cued = pc.fill_null(pc.match_substring_regex(text, CUE), False)
        ids = [sentence_ids(x.as_py()) if cue else [] for x, cue in zip(text, cued.to_pylist())]
        yield pa.RecordBatch.from_arrays([
            batch.column("row"), pa.array(ids, pa.list_(pa.string())),
            pa.array([licence_names(x) if x else [] for x in ids], pa.list_(pa.string())),
        ], names=["row", "sentences", "licenses"])


def with_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """A struct ``row`` of all columns, the licence sentences of the text and its licences."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    names = ArrayType(StringType())
    return rows.mapInArrow(_scan, StructType([rows.schema["row"], StructField("sentences", names), StructField("licenses", names)]))


def license_report(spark: SparkSession, tables: str) -> DataFrame:
    """Licence sentences and licences of every document of the corpus."""
    found = with_licenses(documents(spark, tables).select("doc_id", "text"))
    return found.select("row.doc_id", "sentences", "licenses")
