"""Licence scan by canonical digests, in DataFrame expressions only.

Texts that say the same licence become equal once case, punctuation, copyright
lines and equivalent spellings are normalised.  Their digests are joined to
those of the known licences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sockmetrics.llm.license_texts import known_texts

#: Spellings that mean the same, after case and punctuation are gone.
EQUIVALENT = (
    ("licence", "license"), ("sub license", "sublicense"), ("non infringement", "noninfringement"),
    ("non commercial", "noncommercial"), ("organisation", "organization"), ("whilst", "while"),
    ("copyright owner", "copyright holder"), ("https", "http"),
)
#: A line that names who holds the copyright: by a sign, a year before or after the name, a blank to fill in, or names
#: alone.  A line of a sentence about copyright holders, notices or law is none.
COPYRIGHT_LINE = (
    r"^[^\p{L}©]*(?:(?i:copyright|\(c\)|©)[^\p{L}]*(?i:\(c\)|©|\d{4})|©[^\p{L}]*\p{L}|(?i:copyright)[\s:]*[<\[{]"
    r"|(?i:copyright\b|\(c\))(?![^\p{L}]*(?i:holders?|owners?|notices?|licen[cs]es?|laws?|acts?|statements?|interests?|rights?"
    r"|protection|treaty|treaties|infringement|disclaimer|permission|and|or|on|in|to|of|for|is|as|also)\b)"
    r"(?:.{1,80}?\b(?:19|20)\d\d\b|:?(?:\s+(?:[\p{Lu}\p{N}<(&]\S*|and|of|the|by|for|et|al\.?|project|authors\.?|contributors\.?))++[\s.]*$))"
)
BETWEEN_WORDS = r"[^\p{L}\p{N}]+"
#: The number or letter of a list's item at the start of a line.
LIST_MARK = r"^[^\p{L}\p{N}]*+(?:\d{1,2}|\p{L})[.)]\s+(?=\S)"


def canonical(line: Column, dropped: str) -> Column:
    """The line's words in lower case with one space between them; null without words or for a line that only claims rights."""
    words = F.lower(F.trim(F.regexp_replace(line, dropped, " ")))
    return F.when(~line.rlike(COPYRIGHT_LINE) & ~words.isin("", "all rights reserved"), words)


def digest(words: Column) -> Column:
    """SHA-256 of the words in their common spelling."""
    for other, common in EQUIVALENT:
        words = F.replace(words, F.lit(other), F.lit(common))
    return F.sha2(words, 256)


def digests(text: Column, list_marks: bool = False) -> Column:
    """The digest of the whole text, then that of each line if there are several; null where there are no words.

    The marks of list items are left out unless ``list_marks`` is set.
    """
    dropped = BETWEEN_WORDS if list_marks else f"{LIST_MARK}|{BETWEEN_WORDS}"
    lines = F.transform(F.split(text, "\n"), lambda line: canonical(line, dropped))

    def both(lines: Column) -> Column:
        words = F.array_join(lines, " ")
        whole = F.array(F.when(F.length(words) > 0, digest(words)))
        return F.when(F.size(lines) > 1, F.concat(whole, F.transform(lines, digest))).otherwise(whole)

    return F.transform(F.array(lines), both)[0]  # the lines are computed once


def scan(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """(doc_id, line, license_id) where a document, or a line of it, is a known licence text.

    ``line`` is 0 for the whole document and else the number of the line, from
    1; a document of one line is only reported as a whole.  ``known`` holds
    (license_id, text) and defaults to common licences.  Null and empty texts
    match nothing; rows that repeat a doc_id are each reported.
    """
    known = known if known is not None else docs.sparkSession.createDataFrame(known_texts(), "license_id string, text string")
    # in a text without line breaks, list marks cannot be told from other numbers and stay
    both = F.array(digests(F.col("text"))[0], digests(F.col("text"), list_marks=True)[0])
    wanted = known.select("license_id", F.explode(both).alias("digest")).where("digest is not null").distinct()
    found = docs.select("doc_id", F.posexplode(digests(F.col("text"))).alias("line", "digest"))
    return found.join(wanted, "digest").select("doc_id", "line", "license_id")
