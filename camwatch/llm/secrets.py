"""Secrets in texts: fixed patterns, and values beside credential words that are hard to guess."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from camwatch.llm.common import stored

KINDS = ["assign", "access", "hex", "guess"]
# Kind, pattern, group to measure, and least length of that group. A match that is too short is dropped.
PATTERNS = [
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                          r"([A-Za-z0-9+/_.=-]+)", re.A), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
]
# Words that announce a credential. A text without any of them, in any case, is not searched for values.
CONTEXT = ["password", "passwd", "passphrase", "pwd", "secret", "token", "apikey", "api_key", "api-key", "credential",
           "private_key", "access_key", "client_key", "bearer"]
# A match ends where the value begins, so a credential word that is itself read as a value is searched from too.
ANNOUNCED = re.compile(r"(?i:" + "|".join(CONTEXT) + r""")s?["']?\s{0,4}(?:[:=]|=>|\bis\b)?\s{0,4}["']?(?=[^\s"'<>,;])""", re.A)
VALUE = re.compile(r"""[^\s"'<>,;]+""", re.A)
ENDS = ".:!?)"  # punctuation that may follow a value, and adds nothing to it

# Frequent parts of passwords, most frequent first. Words of the searched texts follow them.
COMMON = ["password", "qwerty", "letmein", "admin", "welcome", "secret", "monkey", "dragon", "master", "login", "hello",
          "iloveyou", "princess", "sunshine", "shadow", "football", "baseball", "superman", "batman", "trustno1",
          "access", "token", "changeme", "default", "example", "test", "user", "root", "guest", "love", "summer",
          "winter", "spring", "autumn", "your", "here", "none", "null", "true", "false", "placeholder", "sample",
          "demo", "temp", "pass", "word", "key", "value", "the", "and", "for", "with", "this", "that", "from", "name"]
KEYBOARD = ["1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz"]
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?"
                  r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)?\d\d")
LONGEST_PART = 26
# Values that need at least 10**10 guesses count as secrets.
HARD = 10.0
# This many of the texts' words are learnt, the ones in most documents; rarer ones are about as hard to guess as their letters.
MOST_WORDS = 50_000
# A word of prose: letters alone between blanks or punctuation. Letters within a value are none, so secrets aren't learnt.
PROSE_WORD = r"""(?<![^\s("'])([A-Za-z][a-z]{2,25})(?=[\s.,;:!?)"']|$)"""
REMEMBERED = 100_000

_WALKS = [row[::step] for row in KEYBOARD for step in (1, -1)]


class Guesser:
    """How many guesses a value takes when words are tried in the order of ``COMMON`` and then ``words``."""

    def __init__(self, words: Iterable[str] = ()):
        self.rank = {w: i + 1 for i, w in enumerate(dict.fromkeys([*COMMON, *words]))}
        self.parts: dict[str, float] = {}

    def cost(self, value: str, enough: float = math.inf) -> float:
        """log10 of the guesses needed for ``value`` by its cheapest cut into parts.

        Dynamic programming over cut places: best[j] is the least cost of value[:j]. A part is a
        known word, a date, a keyboard or alphabet walk, a repeat of a shorter part, or a single
        character found by brute force.

        Once every way through the value costs at least ``enough``, a lower bound of that size is
        returned: each cut has a place among any LONGEST_PART successive ones.
        """
        best = [0.0] + [math.inf] * len(value)
        for end in range(1, len(value) + 1):
            best[end] = best[end - 1] + _character(value[end - 1])
            for start in range(max(0, end - LONGEST_PART), end - 1):
                cost = self.part(value[start:end])
                if best[start] + cost < best[end]:
                    best[end] = best[start] + cost
            if best[end] >= enough and (least := min(best[max(0, end - LONGEST_PART + 1):end + 1])) >= enough:
                return least
        return best[-1]

    def part(self, part: str) -> float:
        if part not in self.parts:
            if len(self.parts) >= REMEMBERED:
                self.parts.clear()
            self.parts[part] = self._part(part)
        return self.parts[part]

    def _part(self, part: str) -> float:
        lower, cost = part.lower(), math.inf
        if lower in self.rank:
            cost = math.log10(self.rank[lower] + 1) + (part != lower) * math.log10(4)
        if len(part) >= 3 and any(lower in walk for walk in _WALKS):
            cost = min(cost, math.log10(len(_WALKS) * 10 * len(part)))
        if 4 <= len(part) <= 10 and DATE.fullmatch(part):
            cost = min(cost, math.log10(366 * 120) if len(part) > 4 else math.log10(120))
        for size in range(1, len(part) // 2 + 1):
            if len(part) % size == 0 and part == part[:size] * (len(part) // size):
                unit = sum(map(_character, part[:size]))
                if size > 1:
                    unit = min(self.part(part[:size]), unit)
                cost = min(cost, unit + math.log10(len(part) // size))
                break
        return cost


def guess_cost(value: str, enough: float = math.inf) -> float:
    """As ``Guesser.cost``, with common parts of passwords as the only known words."""
    return Guesser().cost(value, enough)


def _character(c: str) -> float:
    return math.log10(10 if c.isdigit() else 26 if c.isalpha() and c.isascii() else 33 if c.isascii() else 1000)


def find_secrets(text: str, hard: float = HARD, guesser: Guesser | None = None) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret by start, then kind; places in code points, end exclusive."""
    guesser = guesser or Guesser()
    lower = text.lower()
    found = []
    context = any(w in lower for w in CONTEXT)
    for kind, pattern, group, least in PATTERNS:
        if kind == "hex" or context and kind == "assign" or kind == "access" and "AKIA" in text:
            found += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    if context:
        taken = [(a, b) for a, b, _ in found]
        end = secret_end = 0
        for m in ANNOUNCED.finditer(text):
            start = m.end()
            if start >= end:  # otherwise it lies in the value before, and ends with it
                end = VALUE.match(text, start).end()
            if start < secret_end or any(a < end and start < b for a, b in taken):
                continue
            if guesser.cost(text[start:end].rstrip(ENDS), hard) >= hard:
                found.append((start, end, "guess"))
                secret_end = end
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def prose_words(docs: DataFrame, most: int = MOST_WORDS) -> list[str]:
    """The words of ``docs`` that stand in most documents, at least in two, most frequent first; at most ``most``.

    Words are taken by classes of like frequency, each of them whole, so the driver gets only the words it keeps.
    """
    words = F.transform(F.regexp_extract_all("text", F.lit(PROSE_WORD), F.lit(1)), F.lower)
    counted = stored(docs.select(F.explode(F.array_distinct(words)).alias("word")).groupBy("word").agg(F.count("*").alias("docs"))
                     .where("docs > 1").withColumn("class", F.floor(F.log2("docs") * 8)), "prose-words")
    least = None
    for row in counted.groupBy("class").count().orderBy(F.desc("class")).collect():  # a few hundred classes
        most -= row["count"]
        if most < 0:
            break
        least = row["class"]
    kept = counted.where(F.col("class") >= F.lit(least)).orderBy(F.desc("docs"), "word")
    return [row.word for row in kept.collect()]


def secret_spans(text: Column, words: Iterable[str] = ()) -> Column:
    """Array of (start, end, kind) structs for a text column; null and empty texts have none."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
    known, ready = list(words), []

    def spans(texts: pa.Array) -> pa.Array:
        if not ready:
            ready.append(Guesser(known))
        return pa.array([[{"start": a, "end": b, "kind": k} for a, b, k in find_secrets(t.as_py() or "", guesser=ready[0])]
                         for t in texts], kind)

    return F.arrow_udf(spans, "array<struct<start:long,end:long,kind:string>>")(text)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and found (array of start, end, kind), one row per input row, repeated rows included.

    Fixed patterns find secrets of known form. Behind words such as "password", any other value
    counts too that is hard to guess for someone who knows the words of ``docs``. Null and empty texts
    hold none, and an empty table gives no rows.
    """
    return docs.select("doc_id", secret_spans(F.col("text"), prose_words(docs)).alias("found"))
