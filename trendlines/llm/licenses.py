"""Licenses named or granted in texts, by ordered signature rules.

Each license has hand-written patterns for its name, its short identifier, its
address on the web and a sentence that no other license has. A rule is tried only where
its keywords stand: each text is reduced once to words in lower case with single blanks, one
distinct word of each rule is looked up among them, then the rule's whole phrase. Of
overlapping detections the one with the higher priority suppresses those that lie
inside it. All steps are built-in DataFrame functions.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlines.llm.spans import located, row_key

# Characters between words: ASCII signs and white space.
BETWEEN = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD = f"[^{BETWEEN}]++"

# Phrases that always name their license, by label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


class License(NamedTuple):
    label: str
    keyword: str  # in lower case, words that stand together in every match of the name
    name: str  # pattern of its name; a blank stands for any white space or sign between words
    identifier: str  # pattern of its short identifier
    address: str  # pattern of its place on the web, without the protocol
    grant: str  # words that only this license has, whatever signs and line breaks are between them


_V = "(?:v|version)?"
_SIGNS = r"[\s\-*#/\"']"
_NOT_LESSER = rf"(?<!(?:lesser|library|affero){_SIGNS}{{1,9}}|lesser{_SIGNS}{{1,9}}gnu{_SIGNS}{{1,9}})"
LICENSES = [
    License("lgpl", "lesser general public", r"(?:gnu )?lesser general public license", r"lgpl", r"gnu\.org/licenses/lesser", "gnu lesser general public license"),
    License("agpl-3.0", "affero", rf"(?:gnu )?affero general public license(?:,? {_V} ?3(?:\.0)?)?", r"agpl-?3(?:\.0)?(?:-only|-or-later)?", r"gnu\.org/licenses/agpl", "remote network interaction"),
    License("gpl-2.0", "general public", rf"{_NOT_LESSER}(?:gnu )?general public license,? {_V} ?2(?:\.0)?", r"gpl-?2(?:\.0)?(?:-only|-or-later)?", r"gnu\.org/licenses/(?:old-licenses/)?gpl-2", "gnu general public license as published by the free software foundation either version 2 of the license"),
    License("gpl-3.0", "general public", rf"{_NOT_LESSER}(?:gnu )?general public license,? {_V} ?3(?:\.0)?", r"gpl-?3(?:\.0)?(?:-only|-or-later)?", r"gnu\.org/licenses/gpl", "gnu general public license as published by the free software foundation either version 3 of the license"),
    License("lgpl-2.1", "lesser", rf"(?:gnu )?lesser general public license,? {_V} ?2(?:\.1)?", r"lgpl-?2\.1(?:-only|-or-later)?", r"gnu\.org/licenses/(?:old-licenses/)?lgpl-2", "gnu lesser general public license as published by the free software foundation either version 2 1 of the license"),
    License("lgpl-3.0", "lesser", rf"(?:gnu )?lesser general public license,? {_V} ?3(?:\.0)?", r"lgpl-?3(?:\.0)?(?:-only|-or-later)?", r"gnu\.org/licenses/lgpl", "gnu lesser general public license as published by the free software foundation either version 3 of the license"),
    License("lgpl-2.0", "library general", rf"(?:gnu )?library general public license(?:,? {_V} ?2(?:\.0)?)?", r"lgpl-?2\.0(?:-only|-or-later)?", r"gnu\.org/licenses/lgpl-2\.0", "gnu library general public license as published by the free software foundation either version 2 of the license"),
    License("gfdl", "free documentation", rf"(?:gnu )?free documentation license(?:,? {_V} ?1\.[123])?", r"gfdl-?1\.[123](?:-only|-or-later)?", r"gnu\.org/licenses/fdl", "no invariant sections"),
    License("apache-1.1", "apache", rf"apache software license,? {_V} ?1\.1", r"apache-1\.1", r"apache\.org/licenses/license-1\.1", "developed by the apache software foundation"),
    License("apache-2.0", "apache", rf"apache (?:software )?license,? {_V} ?2(?:\.0)?", r"apache-?2(?:\.0)?", r"apache\.org/licenses/license-2\.0", "licensed under the apache license"),
    License("mit", "mit", r"(?:the )?mit license", r"mit", r"opensource\.org/licenses/mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    License("mit-0", "mit no attribution", r"mit no attribution(?: license)?", r"mit-0", r"opensource\.org/licenses/mit-0", "and to permit persons to whom the software is furnished to do so the software is provided as is"),
    License("x11", "x11", r"x11 license", r"x11", r"spdx\.org/licenses/x11", "the name of the x consortium shall not be used"),
    License("isc", "isc", r"isc license", r"isc", r"opensource\.org/licenses/isc", "for any purpose with or without fee is hereby granted provided that the above copyright notice"),
    License("0bsd", "zero-clause", r"zero-clause bsd(?: license)?", r"0bsd", r"opensource\.org/licenses/0bsd", "for any purpose with or without fee is hereby granted the software is provided as is"),
    License("bsd-2-clause", "bsd", r"(?:simplified|freebsd|2-clause) bsd(?: license)?|bsd 2-clause(?: license)?", r"bsd-2-clause", r"opensource\.org/licenses/bsd-2", "other materials provided with the distribution this software is provided by"),
    License("bsd-3-clause", "bsd", r"(?:new|modified|revised|3-clause) bsd(?: license)?|bsd 3-clause(?: license)?", r"bsd-3-clause", r"opensource\.org/licenses/bsd-3", "other materials provided with the distribution 3 neither the name of"),
    License("bsd-4-clause", "bsd", r"(?:original|4-clause) bsd(?: license)?|bsd 4-clause(?: license)?", r"bsd-4-clause", r"spdx\.org/licenses/bsd-4", "all advertising materials mentioning features or use of this software must display"),
    License("mpl-1.1", "mozilla", rf"mozilla public license,? {_V} ?1\.1", r"mpl-?1\.1", r"mozilla\.org/mpl/1\.1", "subject to the mozilla public license version 1 1"),
    License("mpl-2.0", "mozilla", rf"mozilla public license(?:,? {_V} ?2(?:\.0)?)?", r"mpl-?2(?:\.0)?", r"mozilla\.org/(?:en-us/)?mpl/2\.0", "subject to the terms of the mozilla public license"),
    License("epl-1.0", "eclipse", rf"eclipse public license(?: -)?,? {_V} ?1(?:\.0)?", r"epl-?1(?:\.0)?", r"eclipse\.org/legal/epl-v10", "terms of the eclipse public license v1 0"),
    License("epl-2.0", "eclipse", rf"eclipse public license(?:(?: -)?,? {_V} ?2(?:\.0)?)?", r"epl-?2(?:\.0)?", r"eclipse\.org/legal/epl-(?:2\.0|v20)", "terms of the eclipse public license 2 0"),
    License("edl-1.0", "eclipse distribution", rf"eclipse distribution license(?:,? {_V} ?1(?:\.0)?)?", r"edl-1\.0", r"eclipse\.org/org/documents/edl", "neither the name of the eclipse foundation inc nor the names of its contributors"),
    License("cddl-1.0", "common development", rf"common development and distribution license(?:,? {_V} ?1(?:\.0)?)?", r"cddl-?1\.0", r"opensource\.org/licenses/cddl", "terms of the common development and distribution license"),
    License("cddl-1.1", "common development", rf"common development and distribution license,? {_V} ?1\.1", r"cddl-?1\.1", r"glassfish\.java\.net/public/cddl", "oracle designates this particular file"),
    License("cpl-1.0", "common public", rf"common public license(?:,? {_V} ?1(?:\.0)?)?", r"cpl-?1\.0", r"opensource\.org/licenses/cpl", "terms of this common public license"),
    License("cpal-1.0", "common public attribution", rf"common public attribution license(?:,? {_V} ?1(?:\.0)?)?", r"cpal-?1\.0", r"opensource\.org/licenses/cpal", "attribution information is set forth"),
    License("eupl-1.1", "european union public", rf"european union public licen[cs]e,? {_V} ?1\.1", r"eupl-?1\.1", r"ec\.europa\.eu/idabc/eupl", "licensed under the eupl version 1 1"),
    License("eupl-1.2", "european union public", rf"european union public licen[cs]e(?:,? {_V} ?1\.2)?", r"eupl-?1\.2", r"joinup\.ec\.europa\.eu.{0,40}eupl", "licensed under the eupl"),
    License("artistic-1.0", "artistic", rf"artistic license,? {_V} ?1(?:\.0)?", r"artistic-1\.0", r"opensource\.org/licenses/artistic-license-1", "the intent of this document is to state the conditions"),
    License("artistic-2.0", "artistic", rf"artistic license(?:,? {_V} ?2(?:\.0)?)?", r"artistic-2\.0", r"opensource\.org/licenses/artistic-license-2", "terms of the artistic license"),
    License("zlib", "zlib", r"zlib(?:/libpng)? license", r"zlib", r"zlib\.net/zlib_license", "altered source versions must be plainly marked"),
    License("libpng", "libpng", r"libpng license", r"libpng(?:-2\.0)?", r"libpng\.org/pub/png/src/libpng-license", "the png reference library is supplied"),
    License("bsl-1.0", "boost", rf"boost software license(?:(?: -)?,? {_V} ?1(?:\.0)?)?", r"bsl-1\.0", r"boost\.org/license_1_0", "organization obtaining a copy of the software and accompanying documentation"),
    License("unlicense", "unlicense", r"(?:the )?unlicense", r"unlicense", r"unlicense\.org", "free and unencumbered software released into the public domain"),
    License("wtfpl", "do what the", r"do what the \S+ you want to public license", r"wtfpl", r"wtfpl\.net", "you just do what the"),
    License("cc0-1.0", "cc0", rf"cc0(?: {_V} ?1\.0)?(?: universal)?", r"cc0-1\.0", r"creativecommons\.org/publicdomain/zero", "waived all copyright and related or neighboring rights"),
    License("public-domain", "public domain", r"(?:dedicated to|placed in|released into) the public domain", r"public-?domain", r"creativecommons\.org/publicdomain/mark", "no copyright is claimed"),
    License("cc-by", "cc", rf"cc by(?: {_V} ?[1-4]\.0)?", r"cc-by-[1-4]\.0", r"creativecommons\.org/licenses/by/", "creative commons attribution 4 0 international license"),
    License("cc-by-sa", "cc", rf"cc by-sa(?: {_V} ?[1-4]\.0)?", r"cc-by-sa-[1-4]\.0", r"creativecommons\.org/licenses/by-sa/", "creative commons attribution sharealike 4 0 international"),
    License("cc-by-nc", "cc", rf"cc by-nc(?: {_V} ?[1-4]\.0)?", r"cc-by-nc-[1-4]\.0", r"creativecommons\.org/licenses/by-nc/", "creative commons attribution noncommercial 4 0 international"),
    License("cc-by-nd", "cc", rf"cc by-nd(?: {_V} ?[1-4]\.0)?", r"cc-by-nd-[1-4]\.0", r"creativecommons\.org/licenses/by-nd/", "creative commons attribution noderivatives 4 0 international"),
    License("cc-by-nc-sa", "cc", rf"cc by-nc-sa(?: {_V} ?[1-4]\.0)?", r"cc-by-nc-sa-[1-4]\.0", r"creativecommons\.org/licenses/by-nc-sa/", "creative commons attribution noncommercial sharealike 4 0 international"),
    License("cc-by-nc-nd", "cc", rf"cc by-nc-nd(?: {_V} ?[1-4]\.0)?", r"cc-by-nc-nd-[1-4]\.0", r"creativecommons\.org/licenses/by-nc-nd/", "creative commons attribution noncommercial noderivatives 4 0 international"),
    License("odbl-1.0", "open database", r"open (?:data commons open )?database license", r"odbl-?1\.0", r"opendatacommons\.org/licenses/odbl", "made available under the open database license"),
    License("odc-by-1.0", "open data commons attribution", r"open data commons attribution license", r"odc-by-1\.0", r"opendatacommons\.org/licenses/by", "made available under the open data commons attribution"),
    License("pddl-1.0", "public domain dedication", r"public domain dedication and license", r"pddl-1\.0", r"opendatacommons\.org/licenses/pddl", "made available under the public domain dedication"),
    License("ofl-1.1", "open font", rf"(?:sil )?open font license(?:,? {_V} ?1\.1)?", r"ofl-?1\.1", r"scripts\.sil\.org/ofl", "this font software is licensed under"),
    License("psf-2.0", "python software", r"python software foundation license(?: version 2)?", r"(?:psf|python)-2\.0", r"docs\.python\.org/.{0,12}license", "psf hereby grants licensee"),
    License("php-3.01", "php", rf"php license(?:,? {_V} ?3\.01?)?", r"php-3\.01?", r"php\.net/license", "this product includes php software"),
    License("ruby", "ruby", r"ruby license", r"ruby", r"ruby-lang\.org/.{0,12}license", "same terms as ruby"),
    License("postgresql", "postgresql", r"postgresql license", r"postgresql", r"postgresql\.org/about/licence", "in no event shall the university of california"),
    License("openssl", "openssl", r"openssl license", r"openssl", r"openssl\.org/source/license", "developed by the openssl project"),
    License("ncsa", "ncsa", r"(?:university of illinois/)?ncsa (?:open source )?license", r"ncsa", r"opensource\.org/licenses/(?:uoi-)?ncsa", "to deal with the software without restriction"),
    License("ms-pl", "microsoft public", r"microsoft public license", r"ms-pl", r"opensource\.org/licenses/ms-pl", "this license governs use of the accompanying software"),
    License("ms-rl", "microsoft reciprocal", r"microsoft reciprocal license", r"ms-rl", r"opensource\.org/licenses/ms-rl", "reciprocal grants for any file you distribute that contains code from the software"),
    License("afl-3.0", "academic free", rf"academic free license(?:,? {_V} ?3(?:\.0)?)?", r"afl-?3\.0", r"opensource\.org/licenses/afl", "licensed under the academic free license"),
    License("osl-3.0", "open software", rf"open software license(?:,? {_V} ?3(?:\.0)?)?", r"osl-?3\.0", r"opensource\.org/licenses/osl", "licensed under the open software license"),
    License("upl-1.0", "universal permissive", r"universal permissive license", r"upl-1\.0", r"oss\.oracle\.com/licenses/upl", "any piece of software and or hardware listed in the lrgrwrks txt file"),
    License("ecl-2.0", "educational community", r"educational community license", r"ecl-?2\.0", r"opensource\.org/licenses/ecl", "licensed under the educational community license"),
    License("sspl-1.0", "server side public", r"server side public license", r"sspl-?1\.0", r"mongodb\.com/licensing/server-side", "if you make the functionality of the program or a modified version available to third parties as a service"),
    License("busl-1.1", "business source", r"business source license", r"busl-?1\.1", r"mariadb\.com/bsl", "redistribute and make non production use of the licensed work"),
    License("elastic-2.0", "elastic", r"elastic license(?: 2\.0)?", r"elastic-2\.0", r"elastic\.co/licensing/elastic-license", "you may not provide the software to third parties as a hosted"),
    License("qpl-1.0", "q public", r"q public license", r"qpl-1\.0", r"opensource\.org/licenses/qpl", "terms of the q public license"),
    License("vim", "vim", r"vim license", r"vim", r"vimdoc\.sourceforge\.net/.{0,20}license", "it is allowed to distribute a modified or extended version of vim"),
]

# How sure each kind of signature is, the surest first.
PRIORITIES = {"identifier": 1.0, "grant": 0.9, "address": 0.8, "name": 0.7}


# Labels of names without a version, which give way to a label with one.
UNVERSIONED = {"lgpl": "lgpl-"}
# Words that many texts about software have; a rule is looked up by another one of its words.
COMMON = {"license", "licenses", "licence", "public", "software", "general", "version", "open", "source", "free", "domain", "common", "provided", "distribution",
          "permission", "copyright", "international", "org", "com", "net", "www"}


class Rule(NamedTuple):
    label: str
    priority: int  # 1 is the highest
    word: str  # that every text with a match has as a whole word
    phrase: str  # that every text with a match has, after a blank
    pattern: str


def _spaced(pattern: str) -> str:
    # Names may break over lines or be set off by signs; a blank that is optional stays optional.
    return pattern.replace(" ?", "\0").replace(" ", f"{_SIGNS}+").replace("\0", r"\s?")


def _words(text: str) -> str:
    return re.sub("[^a-z0-9]+", " ", text.lower()).strip()


def _rule(label: str, priority: int, phrase: str, pattern: str, whole: bool = True) -> Rule:
    # The last word of a phrase that may go on is no whole word of the text.
    known = phrase.split() if whole else phrase.split()[:-1]
    rare = [w for w in known if w not in COMMON] or known
    return Rule(label, priority, max(rare, key=len), f" {phrase} " if whole else f" {phrase}", f"(?i){pattern}")


def rules() -> list[Rule]:
    """Four signatures for each license, in order of priority."""
    made = []
    for x in LICENSES:
        address = _words(re.split(r"[(?\[]|\.\{", x.address)[0].replace("\\", ""))
        made += [
            _rule(x.label, 1, "spdx license identifier", rf"spdx-license-identifier:\s*\(?(?:[\w.+-]+\s+(?:or|and|with)\s+)*+{x.identifier}(?![\w.-])"),
            _rule(x.label, 2, x.grant, rf"(?<![^{BETWEEN}]){x.grant.replace(' ', f'[{BETWEEN}]+')}(?![^{BETWEEN}])"),
            _rule(x.label, 3, address, x.address, whole=False),
            _rule(x.label, 4, _words(x.keyword), rf"(?<![\w-])(?:{_spaced(x.name)})(?![\w-])"),
        ]
    return made


def rule_table(spark: SparkSession) -> DataFrame:
    """The rules as a small DataFrame: label, priority, word, phrase, pattern."""
    rows = [F.struct(*[F.lit(v).alias(n) for n, v in zip(Rule._fields, r)]) for r in rules()]
    return spark.range(1).select(F.inline(F.array(*rows)))


def detect(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License detections that no surer one contains: key_a, key_b, label, priority, start, end."""
    known = F.array(*[F.lit(w) for w in sorted({r.word for r in rules()})])
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower(text_col), "[^a-z0-9]+", " "), F.lit(" "))
    with_words = (docs.select(*row_key(id_col, text_col), F.col(text_col).alias("text"), plain.alias("plain"))
                  .withColumn("words", F.array_intersect(F.split("plain", " "), known)).where(F.size("words") > 0))
    tried = (with_words.select("key_a", "key_b", "text", "plain", F.explode("words").alias("word"))
             .join(F.broadcast(rule_table(docs.sparkSession)), "word").where(F.col("plain").contains(F.col("phrase")) & F.regexp_like("text", F.col("pattern"))))
    found = (tried.select("key_a", "key_b", "label", "priority", F.explode(located(F.col("text"), F.col("pattern"))).alias("s"))
             .select("key_a", "key_b", "label", "priority", "s.start", "s.end").distinct())
    order = Window.partitionBy("key_a", "key_b").orderBy("start", F.desc("end"), "priority", "label")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    # In this order all that contains a detection comes before it, so the farthest end so far tells.
    levels = range(1, len(PRIORITIES) + 1)
    reach = [F.max(F.when(F.col("priority") <= p, F.col("end"))).over(before).alias(f"reach_{p}") for p in levels]
    covered: Column = F.lit(False)
    for p in levels:
        covered = F.when(F.col("priority") == p, F.coalesce(F.col(f"reach_{p}") >= F.col("end"), F.lit(False))).otherwise(covered)
    return found.select("*", *reach).where(~covered).select("key_a", "key_b", "label", "priority", "start", "end")


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licenses of every row.

    Columns: id_col; n_words; n_base, first_word and last_word, the number of
    places where a license phrase stands and the number of the word where the
    first and last one starts (null without any); base_labels, labels of those
    phrases; labels, these and the detections'; score, how sure the surest
    signature is. Null and empty texts have no words; repeated rows stay.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    phrases = "|".join(p.replace(" ", f"[{BETWEEN}]+") for p in PHRASES)
    phrase = rf"(?i)(?<![^{BETWEEN}])(?:{phrases})(?![^{BETWEEN}])"
    words = lambda c: F.regexp_count(c, F.lit(WORD)).cast("long")
    base = docs.select(F.col(id_col), *row_key(id_col, text_col), text.alias("text"), words(text).alias("n_words"),
                       F.regexp_extract_all(text, F.lit(phrase), F.lit(0)).alias("found"))
    any_found = F.size("found") > 0
    around = F.split("text", phrase, -1)
    label = F.create_map(*[F.lit(x) for pair in PHRASES.items() for x in pair])
    as_phrase = lambda m: F.trim(F.regexp_replace(F.lower(m), f"[{BETWEEN}]+", " "))
    base = base.select(
        id_col, "key_a", "key_b", "n_words", F.size("found").cast("long").alias("n_base"),
        F.when(any_found, words(F.element_at(around, 1))).alias("first_word"),
        F.when(any_found, F.col("n_words") - words(F.element_at(around, -1)) - words(F.element_at("found", -1))).alias("last_word"),
        F.array_distinct(F.transform("found", lambda m: F.element_at(label, as_phrase(m)))).alias("base"))
    score = F.element_at(F.array(*[F.lit(s) for s in PRIORITIES.values()]), F.min("priority").cast("int"))
    more = (detect(docs, id_col, text_col).groupBy("key_a", "key_b")
            .agg(F.collect_set("label").alias("all"), score.alias("sure")))
    more = more.withColumn("more", F.col("all"))
    for name, versions in UNVERSIONED.items():
        versioned = F.exists("all", lambda x: x.startswith(versions))
        more = more.withColumn("more", F.when(versioned, F.array_remove("more", name)).otherwise(F.col("more")))
    none = F.array().cast("array<string>")
    return (base.join(more.drop("all"), ["key_a", "key_b"], "left")
            .select(id_col, "n_words", "n_base", "first_word", "last_word",
                    F.array_join(F.sort_array("base"), ",").alias("base_labels"),
                    F.array_join(F.sort_array(F.array_union("base", F.coalesce("more", none))), ",").alias("labels"),
                    F.greatest(F.coalesce("sure", F.lit(0.0)), F.when(F.size("base") > 0, PRIORITIES["name"]).otherwise(0.0)).alias("score")))
