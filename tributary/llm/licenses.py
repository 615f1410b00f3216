"""Licence notices found by ordered signature rules, with built-in Spark expressions only.

Each licence name gives several rules: a tag, a grant ("licensed under ..."), a pointer ("see the ... for details") and
a bare mention. SPDX tags name licences by identifiers, and licence texts that never say their name are known by their
wording. A keyword check decides which texts, and then which rules, need regular expressions at all. Matches
become intervals of words; an interval that lies inside one of a rule with the same or a higher priority is dropped, so
the mention inside a grant does not count again. Four common phrases are also counted wherever they stand.

Words are runs of ASCII letters and digits and of all non-ASCII characters, compared in lower case.

Defined results: null and empty texts have no words and no labels; repeated rows get equal results; rows without a key
keep their words and phrases and have no further labels.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tributary.session import cut_lineage

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Phrases counted at every place, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Licence labels and the names they go by, in lower-case words.
NAMES = {
    "0bsd": ["zero clause bsd license", "0bsd license"],
    "afl": ["academic free license"],
    "agpl": ["gnu affero general public license", "gnu agpl", "agplv3"],
    "all-rights-reserved": ["all rights reserved"],
    "apache": ["apache license", "apache software license"],
    "apsl": ["apple public source license"],
    "artistic": ["artistic license"],
    "beerware": ["beerware license"],
    "boost": ["boost software license"],
    "bsd": ["bsd license", "bsd style license"],
    "bsd-2-clause": ["bsd 2 clause license", "simplified bsd license", "freebsd license"],
    "bsd-3-clause": ["bsd 3 clause license", "new bsd license", "revised bsd license", "modified bsd license"],
    "bsd-4-clause": ["bsd 4 clause license", "original bsd license"],
    "cc-by": ["cc by", "creative commons attribution"],
    "cc-by-nc": ["cc by nc", "creative commons attribution noncommercial", "creative commons attribution non commercial"],
    "cc-by-nc-nd": ["cc by nc nd", "creative commons attribution noncommercial noderivatives"],
    "cc-by-nc-sa": ["cc by nc sa", "creative commons attribution noncommercial sharealike"],
    "cc-by-nd": ["cc by nd", "creative commons attribution noderivatives"],
    "cc-by-sa": ["cc by sa", "creative commons attribution sharealike", "creative commons attribution share alike"],
    "cc0": ["cc0", "creative commons zero"],
    "cddl": ["common development and distribution license"],
    "cecill": ["cecill license"],
    "cpl": ["common public license"],
    "epl": ["eclipse public license"],
    "eupl": ["european union public licence", "european union public license"],
    "gfdl": ["gnu free documentation license"],
    "gpl": ["gnu general public license", "gnu gpl", "gplv2", "gplv3"],
    "ipl": ["ibm public license"],
    "isc": ["isc license"],
    "json": ["json license"],
    "lgpl": ["gnu lesser general public license", "gnu library general public license", "gnu lgpl", "lgplv2", "lgplv3"],
    "libpng": ["libpng license"],
    "mit": ["mit license", "expat license", "x11 license"],
    "mpl": ["mozilla public license"],
    "ms-pl": ["microsoft public license"],
    "ms-rl": ["microsoft reciprocal license"],
    "mulan": ["mulan permissive software license"],
    "ncsa": ["university of illinois ncsa open source license"],
    "odbl": ["open database license"],
    "odc-by": ["open data commons attribution license"],
    "ofl": ["sil open font license", "open font license"],
    "openssl": ["openssl license"],
    "osl": ["open software license"],
    "php": ["php license"],
    "postgresql": ["postgresql license"],
    "python": ["python software foundation license", "psf license", "python license"],
    "qpl": ["q public license"],
    "ruby": ["ruby license"],
    "sleepycat": ["sleepycat license"],
    "unicode": ["unicode license"],
    "unlicense": ["the unlicense"],
    "vim": ["vim license"],
    "w3c": ["w3c software notice and license", "w3c license"],
    "zlib": ["zlib license", "zlib libpng license"],
    "zpl": ["zope public license"],
}

#: Forms in which a name appears: pattern around it, priority, and how sure it makes a detection.
FORMS = [
    (r"spdx license identifier {name}", 3, 1.0),
    (r"(?:licensed|released|distributed|published|provided|available) under (?:the )?(?:terms of (?:the )?)?{name}", 2, 0.9),
    (r"see (?:the )?{name} for (?:more )?details", 2, 0.8),
    (r"{name}", 1, 0.6),
]
_VERSION = r"(?: version)?(?: v?\d+){0,3}"

#: Identifiers in SPDX tags, without their version, in lower-case words.
SPDX = {
    "0bsd": ["0bsd"],
    "afl": ["afl"],
    "agpl": ["agpl"],
    "apache": ["apache"],
    "apsl": ["apsl"],
    "artistic": ["artistic"],
    "beerware": ["beerware"],
    "boost": ["bsl"],
    "bsd-2-clause": ["bsd 2 clause"],
    "bsd-3-clause": ["bsd 3 clause"],
    "bsd-4-clause": ["bsd 4 clause"],
    "busl": ["busl"],
    "cc-by": ["cc by"],
    "cc-by-nc": ["cc by nc"],
    "cc-by-nc-nd": ["cc by nc nd"],
    "cc-by-nc-sa": ["cc by nc sa"],
    "cc-by-nd": ["cc by nd"],
    "cc-by-sa": ["cc by sa"],
    "cc0": ["cc0"],
    "cddl": ["cddl"],
    "cecill": ["cecill", "cecill b", "cecill c"],
    "cpl": ["cpl"],
    "epl": ["epl"],
    "eupl": ["eupl"],
    "gfdl": ["gfdl"],
    "gpl": ["gpl"],
    "ipl": ["ipl"],
    "isc": ["isc"],
    "json": ["json"],
    "lgpl": ["lgpl"],
    "libpng": ["libpng"],
    "mit": ["mit", "x11"],
    "mit-0": ["mit 0"],
    "mpl": ["mpl"],
    "ms-pl": ["ms pl"],
    "ms-rl": ["ms rl"],
    "mulan": ["mulanpsl"],
    "ncsa": ["ncsa"],
    "odbl": ["odbl"],
    "odc-by": ["odc by"],
    "ofl": ["ofl"],
    "openssl": ["openssl"],
    "osl": ["osl"],
    "php": ["php"],
    "postgresql": ["postgresql"],
    "python": ["python", "psf"],
    "qpl": ["qpl"],
    "ruby": ["ruby"],
    "sleepycat": ["sleepycat"],
    "unicode": ["unicode", "unicode dfs"],
    "unlicense": ["unlicense"],
    "vim": ["vim"],
    "w3c": ["w3c"],
    "wtfpl": ["wtfpl"],
    "zlib": ["zlib"],
    "zpl": ["zpl"],
}
_TAG = "spdx license identifier"
_IDS = "|".join(sorted((name for names in SPDX.values() for name in names), key=lambda name: (-len(name), name)))
#: An identifier in a tag that another one follows, as in "MIT OR Apache-2.0".
_LISTED = (
    rf"((?: {_TAG}|\G(?!^)) (?:{_IDS})(?: \d+){{0,3}}(?: only| or later)?(?: with(?: [a-z0-9]+){{1,6}}?)?) (?:or|and)(?! later)(?= )"
)

_GRANTED = "permission is hereby granted free of charge"
_FREELY = "distribute this software for any purpose with or without fee is hereby granted"
_FORMS_OF_CODE = "redistribution and use in source and binary forms"
_ENDORSE = "endorse or promote products"
#: Wordings of licence texts: label, words that must stand in the text, what follows them, and priority.
TEXTS = [
    ("mit", _GRANTED, r"(?! to any person or organization)(?! to any person obtaining a copy of (?:the )?(?:font|unicode|data))(?!.{0,120} to deal with the software)", 2),
    ("mit-0", _GRANTED, r".{0,400}? is furnished to do so the software is provided", 2),
    ("ncsa", _GRANTED, r" to any person obtaining a copy of this software.{0,60}? to deal with the software", 2),
    ("boost", _GRANTED, r" to any person or organization obtaining a copy of the software", 2),
    ("ofl", _GRANTED, r" to any person obtaining a copy of the font software", 2),
    ("unicode", _GRANTED, r" to any person obtaining a copy of (?:the unicode )?data files", 2),
    ("bsd", _FORMS_OF_CODE, "", 2),
    ("bsd-2-clause", _FORMS_OF_CODE, r".{0,800}? provided with the distribution this software is provided", 2),
    ("bsd-3-clause", _FORMS_OF_CODE, rf".{{0,1500}}? {_ENDORSE}", 2),
    ("bsd-4-clause", _FORMS_OF_CODE, rf".{{0,900}}? all advertising materials mentioning.{{0,600}}? {_ENDORSE}", 3),
    ("isc", _FREELY, r" provided that the above copyright notice", 2),
    ("0bsd", _FREELY, r"(?! provided that)", 2),
    ("postgresql", "for any purpose without fee and without a written agreement is hereby granted", "", 2),
    ("zlib", "in no event will the authors be held liable for any damages arising from the use of this software", "", 2),
    ("unlicense", "this is free and unencumbered software released into the public domain", "", 2),
    ("apache", "you may not use this file except in compliance with the license", "", 2),
    ("beerware", "as long as you retain this notice you can do whatever you want with this stuff", "", 2),
    ("wtfpl", "do what the fuck you want to public license", "", 2),
    ("cc0", "has dedicated the work to the public domain by waiving all", "", 2),
]

#: A text without any of these has none of the names, tags and wordings.
GATE = r"(?i)licen[sc]e|gpl|(?<![a-z0-9])cc(?![a-z])|reserved|creative|hereby|redistribution|unencumbered|liable|retain|dedicated"


def _fixed_rules() -> Column:
    """The rules for tags and for licence texts."""
    tags = [(label, f"{_TAG} {name}", _VERSION, 3, 1.0) for label, names in SPDX.items() for name in names]
    texts = [(label, words, rest, priority, 0.9) for label, words, rest, priority in TEXTS]
    return F.array(
        *[
            F.struct(
                F.lit(label).alias("label"),
                F.lit(f" {words} ").alias("keyword"),
                F.lit(f"(?<= ){words}{rest}(?= )").alias("pattern"),
                F.lit(priority).alias("priority"),
                F.lit(sure).alias("sure"),
            )
            for label, words, rest, priority, sure in tags + texts
        ]
    )


def _rules() -> Column:
    """All rules as one array; a rule's keyword is its licence name, tag or wording."""
    named = F.map_from_entries(F.array(*[F.struct(F.lit(k), F.array(*map(F.lit, v))) for k, v in NAMES.items()]))
    forms = F.array(*[F.struct(F.lit(p).alias("form"), F.lit(n).alias("priority"), F.lit(s).alias("sure")) for p, n, s in FORMS])

    def of_name(label: Column, name: Column) -> Column:
        return F.transform(
            forms,
            lambda form: F.struct(
                label.alias("label"),
                F.concat(F.lit(" "), name, F.lit(" ")).alias("keyword"),
                F.concat(
                    F.lit("(?<= )"), F.replace(form["form"], F.lit("{name}"), name), F.lit(_VERSION + "(?= )")
                ).alias("pattern"),
                form["priority"].alias("priority"),
                form["sure"].alias("sure"),
            ),
        )

    entries = F.map_entries(named)
    named_rules = F.flatten(F.flatten(F.transform(entries, lambda e: F.transform(e["value"], lambda name: of_name(e["key"], name)))))
    return F.concat(named_rules, _fixed_rules())


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _phrase_places(words: Column, phrase: str) -> tuple[Column, Column, Column]:
    """How often a phrase stands in the words, and where it first and last starts, from what surrounds its places."""
    parts = F.split(words, f"(?<= ){phrase}(?= )", -1)
    count = F.size(parts) - 1
    first = _spaces(F.element_at(parts, 1)) - 1
    last = _spaces(words) - _spaces(F.element_at(parts, -1)) - phrase.count(" ") - 1
    return count, F.when(count > 0, first), F.when(count > 0, last)


def match_rules(notices: DataFrame) -> DataFrame:
    """The detections that are left in ``key, words`` rows: ``key, label, sure``."""
    tag_each = F.when(F.contains(F.col("words"), F.lit(f" {_TAG} ")), F.regexp_replace("words", _LISTED, f"$1 {_TAG}")).otherwise(F.col("words"))
    notices = notices.select("key", tag_each.alias("words"))
    rule = notices.select("key", "words", F.explode(F.filter(_rules(), lambda r: F.contains(F.col("words"), r["keyword"]))).alias("r"))
    parts = F.split("words", F.col("r.pattern"), -1)
    # what precedes a match, and the match itself, which ends just before what follows
    found = rule.select(
        "key", "r", F.posexplode(F.arrays_zip(parts.alias("before"), F.regexp_extract_all("words", F.col("r.pattern"), 0).alias("match")))
    ).where(F.col("col.match").isNotNull())
    so_far = Window.partitionBy("key", "r.pattern").orderBy("pos")
    start = F.sum(_spaces(F.col("col.before"))).over(so_far) + F.sum(_spaces(F.col("col.match"))).over(so_far)
    placed = found.select("key", "r", "pos", start.alias("stop"), _spaces(F.col("col.match")).alias("gaps"))
    placed = placed.withColumn("start", F.col("stop") - F.col("gaps"))
    wider = Window.partitionBy("key").orderBy("start", F.desc("stop"), F.desc("r.priority"), "r.pattern")
    wider = wider.rowsBetween(Window.unboundedPreceding, -1)
    levels = sorted({priority for _, priority, _ in FORMS} | {priority for *_, priority in TEXTS})
    inside = [
        (F.col("r.priority") <= level) & (F.max(F.when(F.col("r.priority") == level, F.col("stop"))).over(wider) >= F.col("stop"))
        for level in levels
    ]
    kept = placed.withColumn("inside", F.coalesce(reduce(or_, [F.coalesce(i, F.lit(False)) for i in inside]), F.lit(False)))
    return kept.where(~F.col("inside")).select("key", "r.label", "r.sure")


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licences named in every text.

    Returns ``key, n_words, n_phrases, first_phrase, last_phrase, phrase_labels, labels, score``; phrase places are word
    numbers from 0, both label arrays are sorted, and the score is that of the surest detection, 0 without any. Only
    keys, counts and the texts that pass the keyword check are written and shuffled.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    spaced = F.translate(F.regexp_replace(F.concat(F.lit(" "), content, F.lit(" ")), _BETWEEN, " "), _UPPER, _LOWER)
    rows = cut_lineage(
        docs.select(
            F.col(key).alias("key"),
            F.regexp_count(content, F.lit(_WORD)).cast("long").alias("n_words"),
            F.when(content.rlike(GATE), spaced).alias("words"),
        )
    )
    places = {label: _phrase_places(F.col("words"), phrase) for phrase, label in PHRASES.items()}
    n_phrases = reduce(lambda a, b: a + b, [F.coalesce(n, F.lit(0)) for n, _, _ in places.values()])
    phrase_labels = F.array_sort(F.array_compact(F.array(*[F.when(n > 0, label) for label, (n, _, _) in places.items()])))
    counted = rows.select(
        "key",
        "n_words",
        F.when(F.col("words").isNull(), 0).otherwise(n_phrases).cast("long").alias("n_phrases"),
        F.least(*[first for _, first, _ in places.values()]).cast("long").alias("first_phrase"),
        F.greatest(*[last for _, _, last in places.values()]).cast("long").alias("last_phrase"),
        phrase_labels.alias("phrase_labels"),
    )
    detected = match_rules(rows.where("words is not null and key is not null").select("key", "words").distinct())
    by_key = detected.groupBy("key").agg(F.collect_set("label").alias("more"), F.max("sure").alias("sure"))
    more = F.coalesce("more", F.array().cast("array<string>"))
    base_score = F.when(F.col("n_phrases") > 0, 0.6).otherwise(0.0)
    return counted.join(by_key, "key", "left").select(
        *counted.columns,
        F.array_sort(F.array_union("phrase_labels", more)).alias("labels"),
        F.greatest(F.coalesce("sure", F.lit(0.0)), base_score).alias("score"),
    )
