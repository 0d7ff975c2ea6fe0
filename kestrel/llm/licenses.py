"""Licence statements in texts, by ordered signature rules.

A text is brought to lower-case words one space apart.  Each rule is a regular
expression over the words, tried only where its keyword occurs.  A statement
that grants a licence counts more than an identifier, and that more than a mere
name; a find that lies inside one of equal or higher rank is suppressed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.columns import bind, present
from kestrel.sources.tables import read_table

GRANT, IDENTIFIER, NAME = 3, 2, 1
CONFIDENCE = {GRANT: 1.0, IDENTIFIER: 0.9, NAME: 0.6}
# No rule matches more words than this.
_MAX_MATCH_WORDS = 24
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases that are always reported.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

_V = "( version| v)?"
# Label and name of each licence, as regular expressions over lower-case words.
LICENSES = {
    "mit": "(mit|expat) licen[cs]e",
    "mit-0": "mit no attribution",
    "x11": "x11 licen[cs]e",
    "isc": "isc licen[cs]e",
    "apache-1.1": f"apache (software )?licen[cs]e{_V} 1 1",
    "apache-2": f"apache (software )?licen[cs]e{_V} 2( 0)?",
    "apache": "apache (software )?licen[cs]e",
    "bsd-2": "(2|two) clause (simplified )?bsd( licen[cs]e)?",
    "bsd-2-simplified": "simplified bsd licen[cs]e",
    "bsd-3": "(3|three) clause (new |revised )?bsd( licen[cs]e)?",
    "bsd-3-new": "(new|revised|modified) bsd licen[cs]e",
    "bsd-4": "(4|four) clause bsd( licen[cs]e)?",
    "bsd-0": "(zero|0) clause bsd( licen[cs]e)?",
    "bsd": "bsd( style)? licen[cs]e",
    "gpl-1": f"(gnu )?(general public licen[cs]e|gpl){_V} 1( 0)?",
    "gpl-2": f"(gnu )?(general public licen[cs]e|gpl){_V} 2( 0)?",
    "gpl-3": f"(gnu )?(general public licen[cs]e|gpl){_V} 3( 0)?",
    "gpl": "(gnu )?(general public licen[cs]e|gpl)",
    "lgpl-2": f"(gnu )?(library general public licen[cs]e|lgpl){_V} 2( 0)?",
    "lgpl-2.1": f"(gnu )?(lesser general public licen[cs]e|lgpl){_V} 2 1",
    "lgpl-3": f"(gnu )?(lesser general public licen[cs]e|lgpl){_V} 3( 0)?",
    "lgpl": "(gnu )?((lesser|library) general public licen[cs]e|lgpl)",
    "agpl-3": f"(gnu )?(affero general public licen[cs]e|agpl){_V} 3( 0)?",
    "agpl": "(gnu )?(affero general public licen[cs]e|agpl)",
    "gfdl-1.2": f"(gnu )?free documentation licen[cs]e{_V} 1 2",
    "gfdl-1.3": f"(gnu )?free documentation licen[cs]e{_V} 1 3",
    "gfdl": "(gnu )?free documentation licen[cs]e",
    "mpl-1": f"mozilla public licen[cs]e{_V} 1( 0)?",
    "mpl-1.1": f"mozilla public licen[cs]e{_V} 1 1",
    "mpl-2": f"mozilla public licen[cs]e{_V} 2( 0)?",
    "mpl": "mozilla public licen[cs]e",
    "epl-1": f"eclipse public licen[cs]e{_V} 1( 0)?",
    "epl-2": f"eclipse public licen[cs]e{_V} 2( 0)?",
    "epl": "eclipse public licen[cs]e",
    "edl": "eclipse distribution licen[cs]e",
    "eupl-1.1": f"european union public licen[cs]e{_V} 1 1",
    "eupl-1.2": f"european union public licen[cs]e{_V} 1 2",
    "eupl": "european union public licen[cs]e",
    "cddl-1": f"common development and distribution licen[cs]e{_V} 1( 0)?",
    "cddl": "common development and distribution licen[cs]e",
    "cpl": "common public licen[cs]e",
    "cpal": "common public attribution licen[cs]e",
    "osl-3": f"open software licen[cs]e{_V} 3( 0)?",
    "osl": "open software licen[cs]e",
    "afl-3": f"academic free licen[cs]e{_V} 3( 0)?",
    "afl": "academic free licen[cs]e",
    "artistic-1": f"artistic licen[cs]e{_V} 1( 0)?",
    "artistic-2": f"artistic licen[cs]e{_V} 2( 0)?",
    "artistic": "artistic licen[cs]e",
    "boost-1": f"boost software licen[cs]e{_V} 1( 0)?",
    "boost": "boost software licen[cs]e",
    "zlib": "zlib( libpng)? licen[cs]e",
    "libpng": "libpng licen[cs]e",
    "unlicense": "the unlicense",
    "wtfpl": "(do what the fuck you want to public licen[cs]e|wtfpl)",
    "cc0": "(cc0( 1 0)?( universal)?|creative commons zero) (licen[cs]e|public domain dedication)",
    "cc-by": "(cc by|creative commons attribution)( licen[cs]e)?( [1-4] 0)?",
    "cc-by-sa": "(cc by sa|creative commons attribution share ?alike)( licen[cs]e)?( [1-4] 0)?",
    "cc-by-nd": "(cc by nd|creative commons attribution no ?deriv(ative)?s)( licen[cs]e)?( [1-4] 0)?",
    "cc-by-nc": "(cc by nc|creative commons attribution non ?commercial)( licen[cs]e)?( [1-4] 0)?",
    "cc-by-nc-sa": "(cc by nc sa|creative commons attribution non ?commercial share ?alike)( licen[cs]e)?( [1-4] 0)?",
    "cc-by-nc-nd": "(cc by nc nd|creative commons attribution non ?commercial no ?deriv(ative)?s)( licen[cs]e)?( [1-4] 0)?",
    "cc": "creative commons licen[cs]e",
    "odbl": "open database licen[cs]e",
    "odc-by": "open data commons attribution licen[cs]e",
    "pddl": "public domain dedication and licen[cs]e",
    "ogl-uk": "open government licen[cs]e",
    "ofl-1.1": f"(sil )?open font licen[cs]e{_V} 1 1",
    "ofl": "(sil )?open font licen[cs]e",
    "psf": "(python software foundation|psf) licen[cs]e",
    "python": "python licen[cs]e",
    "php": "php licen[cs]e",
    "ruby": "ruby licen[cs]e",
    "openssl": "openssl licen[cs]e",
    "postgresql": "postgresql licen[cs]e",
    "ncsa": "(university of illinois )?ncsa( open source)? licen[cs]e",
    "ms-pl": "microsoft public licen[cs]e",
    "ms-rl": "microsoft reciprocal licen[cs]e",
    "apsl": "apple public source licen[cs]e",
    "ipl": "ibm public licen[cs]e",
    "lppl": "latex project public licen[cs]e",
    "cecill": "cecill( [abc])? licen[cs]e",
    "mulan": "mulan permissive software licen[cs]e",
    "bsl": "business source licen[cs]e",
    "elastic": "elastic licen[cs]e",
    "sspl": "server side public licen[cs]e",
    "polyform": "polyform (noncommercial|small business|shield|strict) licen[cs]e",
    "openrail": "(open ?rail( m)?|responsible ai) licen[cs]e",
    "proprietary": "proprietary licen[cs]e",
    "public-domain": "(dedicated to|released into|placed in) the public domain",
}
_GRANTS = "(licen[cs]ed|released|distributed|available|published|covered|provided) (under|by)( the terms of)?( the)? "
# Short identifiers that mean a licence wherever they stand.
IDENTIFIERS = {
    "mit-0": "mit 0", "apache-1.1": "apache 1 1", "apache-2": "apache 2 0", "bsd-0": "0bsd",
    "bsd-2": "bsd 2 clause", "bsd-3": "bsd 3 clause", "bsd-4": "bsd 4 clause", "gfdl-1.2": "gfdl 1 2",
    "gfdl-1.3": "gfdl 1 3", "mpl-1": "mpl 1 0", "mpl-1.1": "mpl 1 1", "mpl-2": "mpl 2 0", "epl-1": "epl 1 0",
    "epl-2": "epl 2 0", "eupl-1.1": "eupl 1 1", "eupl-1.2": "eupl 1 2", "cddl-1": "cddl 1 0", "osl-3": "osl 3 0",
    "afl-3": "afl 3 0", "artistic-1": "artistic 1 0", "artistic-2": "artistic 2 0", "boost-1": "bsl 1 0",
    "unlicense": "unlicense", "cc0": "cc0 1 0", "odbl": "odbl 1 0", "odc-by": "odc by 1 0", "pddl": "pddl 1 0",
    "ofl-1.1": "ofl 1 1", "psf": "psf 2 0", "ms-pl": "ms pl", "ms-rl": "ms rl", "apsl": "apsl 2 0",
    "bsl": "busl 1 1", "elastic": "elastic 2 0", "sspl": "sspl 1 0",
}
# Identifiers that are also other words: they count after a word of licensing, or as the whole text.
AMBIGUOUS = {
    "mit": "(mit|expat)", "isc": "isc", "x11": "x11", "zlib": "zlib", "libpng": "libpng", "ncsa": "ncsa", "bsd": "bsd",
    "apache": "apache", "apache-2": "apache( version| v)? 2", "mpl": "mpl", "epl": "epl", "postgresql": "postgresql",
    "openssl": "openssl",
}
# Sentences of the licences' own texts.
SENTENCES = {
    "mit": "permission is hereby granted free of charge( to any person obtaining a copy)?",
    "boost": "permission is hereby granted free of charge to any person or organization obtaining a copy",
    "isc": "permission to use copy modify and( or)? distribute this software for any purpose with or without fee",
    "bsd": "redistribution and use in source and binary forms",
    "zlib": "this software is provided as is without any express or implied warranty",
    "unlicense": "this is free and unencumbered software released into the public domain",
}
_SPDX = "spdx licen[cs]e identifier "
_UNDER = "(licen[cs]ed|released|distributed|available|published|covered|provided) under( the terms of)?( the)? "


def _rules(names: dict[str, str], *before: tuple[int, str]) -> list[tuple[str, int, str, str]]:
    return [(label, rank, f" {start}{name}(?= |$)", name) for label, name in names.items() for rank, start in before]


_RULES = [*_rules(LICENSES, (GRANT, _GRANTS), (IDENTIFIER, _SPDX), (NAME, "")),
          *_rules(IDENTIFIERS, (GRANT, _GRANTS), (IDENTIFIER, _SPDX), (NAME, "")),
          *_rules(AMBIGUOUS, (GRANT, _UNDER), (IDENTIFIER, _SPDX), (NAME, "licen[cs]e ")),
          *[(label, NAME, f"^ {name}$", name) for label, name in AMBIGUOUS.items()],
          *_rules(SENTENCES, (GRANT, ""))]
_PHRASES = [(label, GRANT, f" {phrase}(?= |$)", phrase) for phrase, label in PHRASES.items()]


def keywords(name: str) -> set[str]:
    """Strings of which every match of ``name`` between two spaces contains one:
    the longest fixed part of each of its alternatives."""
    group = re.search(r"\(([^()]*)\)(\??)", name)
    if group:
        return set().union(*[keywords(name[:group.start()] + part + name[group.end():])
                             for part in (["\n"] if group[2] else group[1].split("|"))])
    return {max(re.findall("[a-z0-9 ]+", re.sub(r"\[[^]]*\]|.\?", "\n", f" {name} ")), key=len)}


# Every find contains one of these, so that other texts need no further work.
_STEMS = sorted({"licen" if "licen" in k else k for *_, name in [*_RULES, *_PHRASES] for k in keywords(name)})


def _finds(words: Column, pattern: Column) -> Column:
    """First word and word after the last one of every match."""
    marked = F.split(F.regexp_replace(words, pattern, F.lit("\x01$0")), " ")
    starts = present(marked, lambda word, i: F.when(word.endswith("\x01"), i))
    sizes = F.transform(F.regexp_extract_all(words, pattern, F.lit(0)),
                        lambda m: F.length(m) - F.length(F.replace(m, F.lit(" "), F.lit(""))))
    return bind(sizes, lambda n: F.transform(starts, lambda start, i: F.struct(
        start.alias("start"), (start + F.get(n, i)).alias("end"))))


def _ruled(words: Column, rules: list[tuple[str, int, str, str]]) -> Column:
    """All finds of all rules, in order of their places."""
    table = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(rank).alias("rank"), F.lit(pattern).alias("pattern"),
                               F.array(*map(F.lit, sorted(keywords(name)))).alias("keywords"))
                      for label, rank, pattern, name in rules])
    whole = F.concat(words, F.lit(" "))
    tried = F.filter(table, lambda rule: F.exists(rule["keywords"], lambda k: F.contains(whole, k)))
    found = F.flatten(F.transform(tried, lambda rule: F.transform(_finds(words, rule["pattern"]), lambda at: F.struct(
        at["start"].alias("start"), (-rule["rank"]).alias("order"), (-at["end"]).alias("last"),
        rule["label"].alias("label")))))
    return F.transform(F.sort_array(found), lambda f: F.struct(
        f["start"].alias("start"), (-f["last"]).alias("end"), (-f["order"]).alias("rank"), f["label"].alias("label")))


def _unsuppressed(found: Column) -> Column:
    """The finds that lie in no other of equal or higher rank.

    Of finds with the same start and rank only the longest goes on, so there are
    at most three for each word, and what covers a find stands close before it.
    """
    longest = lambda all_: present(all_, lambda f, i: F.when(
        ~F.coalesce((F.get(all_, i - 1)["start"] == f["start"]) & (F.get(all_, i - 1)["rank"] == f["rank"]),
                    F.lit(False)), f))
    reach = 3 * _MAX_MATCH_WORDS
    covers = lambda c, f: ((c["start"] <= f["start"]) & (c["end"] >= f["end"]) & (c["rank"] >= f["rank"])
                           & ((c["rank"] > f["rank"]) | (c["end"] - c["start"] > f["end"] - f["start"])))
    return bind(bind(found, longest), lambda some: present(some, lambda f, i: F.when(~F.exists(
        F.slice(some, F.greatest(i - reach, F.lit(0)) + 1, 2 * reach), lambda c: covers(c, f)), f)))


def with_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``phrases`` and ``licenses`` of the whole text.

    The last two are arrays of ``start``, ``end`` (first word and word after the
    last, from 0), ``rank`` and ``label``: the places of the fixed phrases, and
    what the rules find.  Null and empty texts have none.
    """
    text = F.coalesce("text", F.lit(""))
    possible = lambda w: bind(F.concat(w, F.lit(" ")), lambda whole: F.exists(
        F.array(*map(F.lit, _STEMS)), lambda stem: F.contains(whole, stem)))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.translate(text, upper, upper.lower()), _SEPARATORS, " ")))
    both = lambda w: F.struct(_ruled(w, _PHRASES).alias("phrases"), _unsuppressed(_ruled(w, _RULES)).alias("licenses"))
    count = F.size(F.filter(F.split(text, _SEPARATORS), lambda w: w != ""))
    nothing = F.array().cast("array<struct<start:int,end:int,rank:int,label:string>>")
    return docs.withColumns({
        "n_words": count.cast("long"),
        "_found": bind(words, lambda w: F.when(possible(w), both(w))),
    }).withColumns({name: F.coalesce(f"_found.{name}", nothing) for name in ("phrases", "licenses")}).drop("_found")


def run_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of every document, with the places of the fixed phrases."""
    found = with_licenses(read_table(spark, root, "documents").select("doc_id", "text"))
    labels = lambda *names: F.array_join(F.array_sort(F.array_distinct(F.concat(
        *[F.col(f"{name}.label") for name in names]))), ",")
    starts = F.col("phrases.start")
    confidence = F.transform("licenses.rank", lambda rank: F.element_at(
        F.create_map(*[F.lit(x) for pair in CONFIDENCE.items() for x in pair]), rank))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        labels("phrases").alias("base_labels"), labels("phrases", "licenses").alias("labels"),
        F.coalesce(F.array_max(confidence), F.when(F.size("phrases") > 0, F.lit(1.0)), F.lit(0.0)).alias("score"))
