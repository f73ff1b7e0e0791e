"""Finding licence notices: an exact set-similarity join of lines and wrapped text with notice templates."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.texts import id_and_text, map_texts, sliced, words_of

# Phrases that name a licence wherever their words follow each other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Notices by label; a line, or a stretch over several lines, matches when it holds enough of a notice's words, in any order.
TEMPLATES = {
    "apache": "Released under the Apache License",
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "cc-by": "Licensed under CC BY 4.0",
    "gpl": "This work is licensed under the GNU General Public License, version 3",
    "gpl-name": "Released under the GPL license",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "mit": "Released under the MIT License",
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "mpl": "Licensed under the Mozilla Public License",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "public-domain": "This work has been dedicated to the public domain",
    "reserved": "All rights reserved",
}
# Words without which a notice is that of another licence, however many others it shares.
TELLING = {"apache": "apache", "apache-2.0": "apache 2", "cc-by": "cc by", "gpl": "gnu general", "gpl-name": "gpl", "mit": "mit",
           "mpl": "mozilla", "mpl-2.0": "mozilla", "public-domain": "public domain"}
MIN_CONTAINMENT = 0.8

NOTICES = pa.list_(pa.struct({"line": pa.int64(), "label": pa.string(), "share": pa.float64()}))
PLACES = pa.list_(pa.struct({"label": pa.string(), "places": pa.list_(pa.int64())}))


class TemplateIndex:
    """Notices as sets of words, ranked from the rarest in the corpus to the most frequent.

    A line holds at least ``needed`` of a notice's n words only if it holds one of the
    n - needed + 1 rarest (prefix filter). Most lines hold no such word and are left there.
    """

    def __init__(self, templates: dict[str, str], frequency: dict[bytes, int], containment: float,
                 telling: dict[str, str] | None = None):
        self.rank = {w: k for k, w in enumerate(sorted(frequency, key=lambda w: (frequency[w], w)))}
        self.notices, self.telling, self.by_prefix, self.reach = {}, {}, {}, {}
        for label, template in templates.items():
            ranks = sorted({self.rank[w] for w in words_of(template)})
            needed = max(1, math.ceil(containment * len(ranks) - 1e-9))
            self.notices[label] = frozenset(ranks), needed
            self.telling[label] = frozenset(self.rank[w] for w in words_of((telling or {}).get(label, "")))
            self.reach[label] = math.ceil(len(words_of(template)) / containment)
            for place, word in enumerate(ranks[:len(ranks) - needed + 1]):
                self.by_prefix.setdefault(word, []).append((label, place))
        self.prefix_words = {w for w, k in self.rank.items() if k in self.by_prefix}

    def search(self, line: list[bytes]) -> dict[str, float]:
        """Every label whose notice the line contains well enough, with the share contained."""
        ranks = sorted({self.rank[w] for w in line if w in self.rank})
        tried, found = set(), {}
        for at, word in enumerate(ranks):
            for label, place in self.by_prefix.get(word, ()):
                notice, needed = self.notices[label]
                # Length and positional filters: what can still be shared from the first common word on.
                if label not in tried and min(len(ranks) - at, len(notice) - place) >= needed:
                    shared = len(notice.intersection(ranks))
                    if shared >= needed and self.telling[label].issubset(ranks):
                        found[label] = shared / len(notice)
                tried.add(label)
        return found

    def search_stretches(self, words: list[bytes]) -> list[tuple[str, int, int, float]]:
        """Label, first and last word, and share of notices within neighbouring words, wherever lines end.

        A stretch has at most a notice's number of words over the least share, so a few
        words more may stand between. Of stretches that overlap, the fullest counts.
        """
        present = {self.rank[w] for w in self.rank.keys() & set(words)}
        labels = {label for word in present for label, _ in self.by_prefix.get(word, ())}
        labels = sorted(k for k in labels if len(self.notices[k][0] & present) >= self.notices[k][1])
        hits = [(at, self.rank[w]) for at, w in enumerate(words) if w in self.rank] if labels else []
        found = []
        for label in labels:
            notice, needed = self.notices[label]
            own, inside, start, best = [hit for hit in hits if hit[1] in notice], Counter(), 0, None
            for at, word in own:
                inside[word] += 1
                while at - own[start][0] >= self.reach[label] or inside[own[start][1]] > 1:
                    inside[own[start][1]] -= 1
                    start += 1
                share = sum(n > 0 for n in inside.values()) / len(notice)
                if share * len(notice) < needed - 1e-9 or not all(inside[w] for w in self.telling[label]):
                    continue
                if best and own[start][0] > best[2]:
                    found.append(best)
                    best = None
                if not best or share > best[3]:
                    best = label, own[start][0], at, share
            found += [best] if best else []
        return found


def word_frequencies(docs: DataFrame, templates: dict[str, str]) -> dict[bytes, int]:
    """How often each word of the templates occurs in the whole corpus; only these counts reach the driver."""
    wanted = sorted({w for t in templates.values() for w in words_of(t)})

    def count(batches):
        total = Counter()
        for batch in sliced(batches):
            found = Counter(words_of("\n".join(batch.column("text").to_pylist())))
            total.update({w: found[w] for w in wanted})
        yield pa.RecordBatch.from_pydict({"word": list(range(len(wanted))), "n": [total[w] for w in wanted]})

    counts = (id_and_text(docs).select("text").mapInArrow(count, "word bigint, n bigint")
              .groupBy("word").agg(F.sum("n").alias("n")).collect())
    return dict.fromkeys(wanted, 0) | {wanted[row.word]: row.n for row in counts}


def phrase_places(words: list[bytes], phrases: dict[str, str]) -> dict[str, list[int]]:
    """For each phrase label that occurs, the word places (from 0) at which the phrase begins."""
    text, found = b" " + b" ".join(words) + b" ", {}
    for phrase, label in phrases.items():
        wanted, at, word, counted = f" {phrase} ".encode(), -1, 0, 0
        while (at := text.find(wanted, at + 1)) >= 0:
            word, counted = word + text.count(b" ", counted, at), at
            found.setdefault(label, []).append(word)
    return found


def find_notices(index: TemplateIndex, text: str, words: list[bytes]) -> list[dict]:
    """Notices in single lines and in text that runs over line ends, each with the line where it begins."""
    lines = [words_of(line) for line in text.split("\n")]
    found = {(k, label): share for k, line in enumerate(lines) for label, share in index.search(line).items()}
    ends = list(accumulate(map(len, lines)))
    for label, first, last, share in index.search_stretches(words):
        first, last = bisect_right(ends, first), bisect_right(ends, last)
        line = next((k for k in range(first, last + 1) if (k, label) in found), first)
        found[line, label] = max(share, found.get((line, label), 0.0))
    return [{"line": line, "label": label, "share": share} for (line, label), share in sorted(found.items())]


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None, phrases: dict[str, str] | None = None,
                  containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Licence notices of every document, by templates and by exact phrases.

    ``notices`` lists each line (from 0) that holds at least the share ``containment`` of
    the distinct words of a template, with its label and that share; a notice that runs
    over line ends counts at the line where it begins. The templates given by default also
    need the word that tells their licence from others. ``phrases`` lists each
    label found by an exact phrase, with its word places; a phrase may run over line ends.
    The id is in ``doc``. NULL and empty texts have neither; repeated rows are each kept.
    """
    telling = TELLING if templates is None else {}
    templates = TEMPLATES if templates is None else templates
    phrases = PHRASES if phrases is None else phrases
    index = TemplateIndex(templates, word_frequencies(docs, templates), containment, telling)

    def scan(batches):
        for batch in sliced(batches):
            n_words, notices, places = [], [], []
            for text in batch.column("text").to_pylist():
                words = words_of(text)
                n_words.append(len(words))
                notices.append([] if index.prefix_words.isdisjoint(words) else find_notices(index, text, words))
                places.append([{"label": k, "places": v} for k, v in phrase_places(words, phrases).items()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(n_words, pa.int64()), pa.array(notices, NOTICES),
                 pa.array(places, PLACES)], names=["doc", "n_words", "notices", "phrases"])

    return map_texts(docs, scan, "n_words bigint, notices array<struct<line:bigint,label:string,share:double>>, "
                                 "phrases array<struct<label:string,places:array<bigint>>>")


def license_report(docs: DataFrame) -> DataFrame:
    """Per document: where licence phrases stand, all licence labels, and how sure the best one is."""
    places = F.flatten("phrases.places")
    found = F.array_union("phrases.label", "notices.label")
    return scan_licenses(docs).select(
        "doc.doc_id", "n_words", F.size(places).cast("bigint").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort("phrases.label"), ",").alias("base_labels"),
        F.array_join(F.array_sort(found), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"))
