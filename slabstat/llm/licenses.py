"""License notices in whole texts, found by ordered signature rules.

Texts are reduced to lower-case words first, so that one rule covers every
spelling of a phrase.  A rule runs only on texts that contain its keyword.  Of
the places found, those within a longer one are dropped (``cc by`` within
``cc by sa``), and of rules that hit the same words the one listed first wins.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstat.llm.columns import UPPER, bind, running_sum, text_or_empty

# Licenses with versions: label, keywords (one of them is in every text with the name), short names and names in full
# (patterns over words), and the first number of each version.
VERSIONED = (
    ("apache", "apache", r"apache(?: software)?", r"apache(?: software)? license", "21"),
    ("gpl", "gpl|general public", r"(?:gnu )?gpl", r"(?:gnu )?general public license(?: gpl)?", "123"),
    ("lgpl", "lgpl|lesser general|library general", r"(?:gnu )?lgpl", r"(?:gnu )?(?:lesser|library) general public license(?: lgpl)?", "23"),
    ("agpl", "agpl|affero", r"(?:gnu )?agpl", r"(?:gnu )?affero general public license(?: agpl)?", "3"),
    ("gfdl", "gfdl|free documentation", r"(?:gnu )?gfdl", r"(?:gnu )?free documentation license(?: gfdl)?", "1"),
    ("mpl", "mpl|mozilla", r"mpl", r"mozilla public license(?: mpl)?", "12"),
    ("epl", "epl|eclipse", r"epl", r"eclipse public license(?: epl)?", "12"),
    ("eupl", "eupl|european union public", r"eupl", r"european union public licen[cs]e(?: eupl)?", "1"),
    ("cddl", "cddl|common development", r"cddl", r"common development and distribution license(?: cddl)?", "1"),
    ("cpl", "cpl|common public", r"cpl", r"common public license(?: cpl)?", "1"),
    ("boost", "bsl|boost", r"bsl", r"boost software license(?: bsl)?", "1"),
    ("artistic", "artistic", r"artistic", r"artistic license", "12"),
    ("python", "psf|python", r"(?:psf|python software foundation|python)", r"(?:psf|python software foundation|python) license", "2"),
    ("php", "php", r"php", r"php license", "3"),
    ("ofl", "ofl|open font", r"(?:sil )?ofl", r"(?:sil )?open font license(?: ofl)?", "1"),
    ("afl", "afl|academic free", r"afl", r"academic free license(?: afl)?", "3"),
    ("osl", "osl|open software", r"osl", r"open software license(?: osl)?", "3"),
)
# Between a name and its number: nothing, ``v`` (also joined to the name), ``version``, or the words of the GNU headers.
VERSION = r"(?: as published by the free software foundation(?: either)?)?(?: version| ?v)? ?{number}(?: 0?[0-3])?"
# Short names that are words or names of other things, and stand for a license only with a version or the word license.
AMBIGUOUS = ("python", "php", "artistic")

# The other licenses: label, keywords and name.
UNVERSIONED = (
    ("mit", "mit", r"mit"),
    ("mit-0", "mit", r"mit (?:no attribution|0)"),
    ("0bsd", "bsd|0bsd", r"(?:0bsd|zero clause bsd|bsd zero clause)"),
    ("isc", "isc", r"isc"),
    ("zlib", "zlib", r"(?:zlib|zlib libpng)"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl|do what", r"(?:wtfpl|do what the fuck you want to public license)(?: version 2)?"),
    ("postgresql", "postgresql", r"postgresql"),
    ("openssl", "openssl", r"openssl"),
    ("ms-pl", "ms pl|microsoft public", r"(?:ms pl|microsoft public license)"),
    ("ms-rl", "ms rl|microsoft reciprocal", r"(?:ms rl|microsoft reciprocal license)"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source)?"),
    ("odbl-1", "odbl|open database", r"(?:odbl|open database license)(?: version| v)?(?: ?1(?: 0)?)?"),
    ("odc-by-1", "odc by|open data", r"(?:odc by|open data commons attribution license)(?: version| v)?(?: ?1(?: 0)?)?"),
    ("pddl-1", "pddl|public domain dedication", r"(?:pddl|public domain dedication and license)(?: version| v)?(?: ?1(?: 0)?)?"),
    ("cc0", "cc0|cc zero|creative commons", r"(?:cc0|cc zero|creative commons zero)(?: ?1(?: 0)?)?"),
    ("cc-by", "cc by|creative commons", r"(?:cc|creative commons) (?:by|attribution)(?: [1234](?: [05])?)?"),
    ("cc-by-sa", "cc by|creative commons", r"(?:cc|creative commons) (?:by sa|attribution share ?alike)(?: [1234](?: [05])?)?"),
    ("cc-by-nd", "cc by|creative commons", r"(?:cc|creative commons) (?:by nd|attribution no ?deriv(?:ative)?s)(?: [1234](?: [05])?)?"),
    ("cc-by-nc", "cc by|creative commons", r"(?:cc|creative commons) (?:by nc|attribution non ?commercial)(?: [1234](?: [05])?)?"),
    ("cc-by-nc-sa", "cc by|creative commons", r"(?:cc|creative commons) (?:by nc sa|attribution non ?commercial share ?alike)(?: [1234](?: [05])?)?"),
    ("cc-by-nc-nd", "cc by|creative commons", r"(?:cc|creative commons) (?:by nc nd|attribution non ?commercial no ?deriv(?:ative)?s)(?: [1234](?: [05])?)?"),
    ("bsd", "bsd", r"bsd(?: style| type)?"),
    ("bsd-2-clause", "bsd|freebsd", r"(?:bsd 2 clause(?: simplified)?|(?:2|two) clause bsd|simplified bsd|freebsd)"),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause(?: new or revised)?|(?:3|three) clause bsd|new bsd|modified bsd|revised bsd)"),
    ("bsd-4-clause", "bsd", r"(?:bsd 4 clause(?: original or old)?|(?:4|four) clause bsd|original bsd)"),
)

LICENSES = (
    *UNVERSIONED,
    *(
        (f"{label}-{number}", keywords, f"(?:{full}|{short}){VERSION.format(number=number)}")
        for label, keywords, short, full, numbers in VERSIONED
        for number in numbers
    ),
    *((label, keywords, full if label in AMBIGUOUS else f"(?:{full}|{short})") for label, keywords, short, full, _ in VERSIONED),
)

# How a notice names a license, most telling first, and how sure that makes it.
FORMS = (
    (r"spdx license identifier {name}", 1.0),
    (r"(?:is |are )?(?:licensed|released|distributed|published|available|provided) under (?:the )?(?:terms of the )?{name}(?: licen[cs]e)?", 0.95),
    (r"(?:subject to|governed by|under) the (?:terms of the )?{name} licen[cs]e", 0.9),
    (r"(?:subject to|governed by|under) the terms (?:and conditions )?of the {name}", 0.9),
    (r"licen[cs]e[ds]? (?:is |as )?(?:the )?{name}", 0.8),
    (r"{name} licen[cs]e[ds]?", 0.75),
    (r"(?:opensource|creativecommons|gnu|spdx) org licen[cs]es {name}", 0.7),
)

# Names that stand for a license without any further word, as all names in full do.
SELF_EVIDENT = (
    "apache-2", "cc0", "cc-by", "cc-by-sa", "cc-by-nd", "cc-by-nc", "cc-by-nc-sa", "cc-by-nc-nd",
    "gpl", "gpl-2", "gpl-3", "lgpl", "lgpl-2", "lgpl-3", "agpl", "agpl-3", "mpl-2",
)

# Licenses known by their own text: label, keyword and words.  Texts that begin alike are told apart by how they go on.
_MIT = "permission is hereby granted free of charge to any person obtaining a copy"
_MIT_FILES = f"{_MIT} of this software and associated documentation files the software to deal"
_MIT_RIGHTS = (
    f"{_MIT_FILES} in the software without restriction including without limitation the rights to use copy modify merge publish "
    "distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so"
)
_BSD = "redistribution and use in source and binary forms"
_BSD_CONDITIONS = (
    f"{_BSD} with or without modification are permitted provided that the following conditions are met"
    "(?: 1| a| i)? redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"
    "(?: 2| b| ii)? redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
    "disclaimer in the documentation and or other materials provided with the distribution(?: and)?(?: 3| c| iii)?"
)
_ISC = "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"
BODIES = (
    ("mit", "permission is hereby", _MIT),
    ("mit-0", "permission is hereby", f"{_MIT_RIGHTS} the software is provided"),
    ("ncsa", "permission is hereby", f"{_MIT_FILES} with the software"),
    ("ofl-1", "permission is hereby", f"{_MIT} of the font software"),
    ("boost-1", "permission is hereby", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("bsd", "redistribution and use", _BSD),
    ("bsd-2-clause", "redistribution and use", f"{_BSD_CONDITIONS} this software is provided"),
    ("bsd-3-clause", "redistribution and use", f"{_BSD_CONDITIONS} (?:neither the names? of|the names? of (?:the )?(?:author|contributors|copyright))"),
    ("bsd-4-clause", "redistribution and use", f"{_BSD_CONDITIONS} all advertising materials"),
    ("apache-1", "redistribution and use", f"{_BSD_CONDITIONS} the end user documentation included with the redistribution"),
    ("php-3", "redistribution and use", f"{_BSD_CONDITIONS} the name php"),
    ("openssl", "redistribution and use", f"{_BSD_CONDITIONS} all advertising materials mentioning features or use of this software must display the following acknowledge?ment this product includes software developed by the openssl project"),
    ("isc", "permission to use", f"{_ISC} provided that"),
    ("0bsd", "permission to use", f"{_ISC} the software is provided"),
    ("postgresql", "permission to use", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("unlicense", "unencumbered software", "this is free and unencumbered software released into the public domain"),
    ("zlib", "warranty in no event", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
)

# Phrases whose every place is reported, whatever other rules find there.
PHRASES = (("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc"))

_NOT_IN_WORDS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
_SPANS = "array<struct<start:bigint,until:bigint,rank:int,label:string,score:double,is_phrase:boolean>>"


def rules() -> list[dict]:
    """All rules by their keywords, in order of priority: each license in each form, whole texts, bare names, the phrases."""
    found = [
        (keywords, form.format(name=name), label, score, False)
        for form, score in FORMS
        for label, keywords, name in LICENSES
    ]
    found += [(keyword, body, label, 0.95, False) for label, keyword, body in BODIES]
    found += [(keywords, name, label, 0.6, False) for label, keywords, name in LICENSES if label in SELF_EVIDENT]
    for label, keywords, _, full, numbers in VERSIONED:
        found += [(keywords, full + VERSION.format(number=number), f"{label}-{number}", 0.6, False) for number in numbers]
        found.append((keywords, full, label, 0.6, False))
    found += [(phrase, phrase, label, 0.9, True) for label, phrase in PHRASES]
    by_keywords: dict[str, list[dict]] = {}
    for rank, (keywords, pattern, label, score, is_phrase) in enumerate(found):
        rule = {"pattern": f"(?<= ){pattern}(?= )", "rank": rank, "label": label, "score": score, "is_phrase": is_phrase}
        by_keywords.setdefault(keywords, []).append(rule)
    return [{"keywords": [f" {k}" for k in keys.split("|")], "rules": group} for keys, group in by_keywords.items()]


_RULES_TYPE = "array<struct<keywords:array<string>,rules:array<struct<pattern:string,rank:int,label:string,score:double,is_phrase:boolean>>>>"


def _first_words() -> list[str]:
    """One of these words is in every text that a rule can match: first words of keywords, also joined to a version."""
    words = {keyword.split()[0] for group in rules() for keyword in group["keywords"]}
    for _, keywords, _, _, numbers in VERSIONED:
        words |= {f"{word}{v}{number}" for word in keywords.split("|") if " " not in word for v in ("", "v") for number in numbers}
    return sorted(words)


def plain_words(text: Column) -> Column:
    """The text with A-Z lower-cased and every ASCII character that is no letter or digit turned into a space."""
    return F.translate(text, UPPER + _NOT_IN_WORDS, UPPER.lower() + " " * len(_NOT_IN_WORDS))


def _n_spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _places(text: Column, rule: Column) -> Column:
    """Where a rule matches in a text of words with one space before each: word positions from 0."""

    def located(found: Column) -> Column:
        gaps = F.transform(F.split(text, rule["pattern"], -1), _n_spaces)
        steps = F.transform(found, lambda match, i: F.get(gaps, i) + F.when(i > 0, _n_spaces(F.get(found, i - 1))).otherwise(0))
        return bind(
            running_sum(steps),
            lambda spaces: F.transform(
                found,
                lambda match, i: F.struct(
                    (F.get(spaces, i) - 1).alias("start"),
                    (F.get(spaces, i) + _n_spaces(match)).alias("until"),
                    rule["rank"].alias("rank"),
                    rule["label"].alias("label"),
                    rule["score"].alias("score"),
                    rule["is_phrase"].alias("is_phrase"),
                ),
            ),
        )

    return bind(
        F.regexp_extract_all(text, rule["pattern"], F.lit(0)),
        lambda found: F.when(F.size(found) > 0, located(found)).otherwise(F.array().cast(_SPANS)),
    )


def _undominated(spans: Column) -> Column:
    """Leave out spans within another one; of equal spans the rule of the lowest rank stays."""
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["until"]).alias("back"), s["rank"].alias("rank"), s.alias("span"))))
    start = F.struct(F.lit(-1).cast("long").alias("reach"), F.array().cast(_SPANS).alias("kept"))
    return F.aggregate(
        ordered,
        start,
        lambda acc, s: F.when(
            s["span"]["until"] > acc["reach"],
            F.struct(s["span"]["until"].alias("reach"), F.array_append(acc["kept"], s["span"]).alias("kept")),
        ).otherwise(acc),
        lambda acc: acc["kept"],
    )


def scan(docs: DataFrame) -> DataFrame:
    """Find license notices in ``docs (doc_id, text)``, one row per row.

    Returns n_words, places (of the phrases), notices (of all other rules,
    after suppression), each an array of spans with label, score and word
    positions.  Null texts count as empty and have none.  Other columns are
    ignored.
    """
    rule_groups = rules()
    may_match = lambda w: F.arrays_overlap(w, F.array(*[F.lit(word) for word in _first_words()]))
    spoken = docs.select(
        "doc_id",
        bind(
            F.split(F.btrim(plain_words(text_or_empty())), " +"),
            lambda w: F.struct(
                F.when(F.get(w, F.lit(0)) == "", 0).otherwise(F.size(w)).cast("long").alias("n_words"),
                F.when(may_match(w), F.concat(F.lit(" "), F.array_join(w, " "), F.lit(" "))).alias("spoken"),
            ),
        ).alias("words"),
    ).select("doc_id", "words.*")
    groups = F.from_json(F.lit(json.dumps(rule_groups)), _RULES_TYPE)

    def detected(text: Column) -> Column:
        near = F.filter(groups, lambda g: F.exists(g["keywords"], lambda k: F.contains(text, k)))
        return F.flatten(F.transform(near, lambda g: F.flatten(F.transform(g["rules"], lambda r: _places(text, r)))))

    spans = F.when(F.col("spoken").isNotNull(), bind(F.col("spoken"), detected)).otherwise(F.array().cast(_SPANS))
    split_up = lambda all_spans: F.struct(
        F.filter(all_spans, lambda s: s["is_phrase"]).alias("places"),
        _undominated(F.filter(all_spans, lambda s: ~s["is_phrase"])).alias("notices"),
    )
    return spoken.select("doc_id", "n_words", bind(spans, split_up).alias("found")).select("doc_id", "n_words", "found.*")


def license_report(docs: DataFrame) -> DataFrame:
    """Labels and places of license notices per document; ``score`` is that of the surest notice, 0 without any."""
    joined = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    phrase_labels = F.transform("places", lambda s: s["label"])
    starts = F.transform("places", lambda s: s["start"])
    scores = F.transform(F.concat("places", "notices"), lambda s: s["score"])
    return scan(docs).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(phrase_labels).alias("base_labels"),
        joined(F.concat(phrase_labels, F.transform("notices", lambda s: s["label"]))).alias("labels"),
        F.coalesce(F.array_max(scores), F.lit(0.0)).alias("score"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents."""
    return license_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
