"""Personal identifiers in texts, from formats and from learned contexts.

Identifiers with a known format (e-mail and IP addresses, card and phone
numbers) are found by rules. They are the seeds of a search for others: the
words around a seed are a pattern, and a pattern that keeps company with one kind
of identifier says what else stands in it. Patterns and the strings that they
surround form a graph; scores go back and forth between the two until they settle.
Strings that don't look like the kind (order numbers, dates and prices among phone
numbers) count against a pattern. Strings in patterns that many different seeds support
and few others contradict are then reported as well.

Secrets are found in the same way, from values that are assigned to a name like
``token`` or ``password``; they are reported apart from personal identifiers.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger import runtime
from rxledger.llm import tables
from rxledger.llm.words import parts

KINDS = ("email", "ip", "card", "phone")
EMAIL, PHONE, SECRET = 0, 3, 4

#: Different seeds that a pattern needs, its least score, and the change of a score that counts.
SEEDS, CONFIDENCE, CHANGE = 5, 0.9, 0.001

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What may be an identifier: a run without white space that has a digit or an @.
_MAYBE = re.compile(r"(?<!\S)[^\s0-9@]*[0-9@]\S*")
#: A group of a number that is written in several, like 030 123 4567 or DE89 3704 0044.
_GROUP = re.compile(r"(?:[A-Z]{2})?[0-9][0-9/.-]*")
_DIGIT = re.compile("[0-9]")
#: A value given to a credential: token = "...", api_key: ..., PASSWORD=...
_ASSIGNED = re.compile(r"""(?i)(?:token|secret|passw(?:or)?d|api[_ -]?key|access[_ -]?key)["']?[ ]{0,3}[:=][ ]{0,3}["']?([^\s"',;]{8,})""")
#: Dates and prices, which no identifier looks like, and numbers as phone numbers are written.
_DATE = re.compile(r"[0-9]{1,4}([-/.])[0-9]{1,2}\1[0-9]{1,4}")
_PRICE = re.compile(r"[0-9]+(?:[.,][0-9]{3})*[.,][0-9]{2}")
_DIALLED = re.compile(r"[(]?[+0][0-9 ()/.-]+|[(]?[0-9]+[)]?(?:[ /.-]+[(]?[0-9]+[)]?)+")
_EDGES = ".,;:!?\"'()[]{}<>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = at
        while domain and start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def known_formats(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the identifiers with a known format, in order. Per kind
    they don't overlap; a match that fails its test is dropped."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_DIGIT.findall(m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def secrets(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(start, kind, end) of assigned credentials that aren't of a known format."""
    if "=" not in text and ":" not in text:
        return []
    found = [(m.start(1), SECRET, m.end(1)) for m in _ASSIGNED.finditer(text)]
    return [x for x in found if not any(a < x[2] and b > x[0] for a, _, b in known)]


def may_be(value: str) -> int:
    """The kinds, as bits, that a string without a known format may belong to by its looks."""
    if "@" in value:
        return 1 << EMAIL
    if _DATE.fullmatch(value) or _PRICE.fullmatch(value):
        return 0
    if 7 <= len(_DIGIT.findall(value)) <= 15 and _DIALLED.fullmatch(value):
        return 1 << PHONE
    return 1 << SECRET if len(value) >= 16 and " " not in value and not value.isdigit() else 0


def _contexts(text: str, start: int, end: int) -> list[str]:
    """The two words before, and the one before with the one behind."""
    before = text[max(0, start - 60) : start].lower().split()
    after = text[end : end + 30].lower().split()
    if not before:
        return []
    return [f"< {' '.join(before[-2:])}", f"{before[-1]} <> {after[0] if after else ''}"]


def _strings(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Strings outside of the known that have a digit or an @; neighbouring groups of
    digits are one string."""
    taken = iter([*known, (len(text) + 1, 0, 0)])
    a, _, b = next(taken)
    first = last = 0
    grouped = False
    for m in _MAYBE.finditer(text):
        value = m[0].strip(_EDGES)
        start = m.start() + m[0].find(value)
        end = start + len(value)
        while b <= start and a <= len(text):
            a, _, b = next(taken)
        if a < end and b > start:
            continue
        group = bool(_GROUP.fullmatch(value))
        if not (grouped and group and value[0].isdigit() and text[last:start] in (" ", ") ", " (")):
            yield first, last
            first = start
        elif text[last] == ")" and text[max(0, first - 1)] == "(":
            first -= 1
        last, grouped = end, group
    yield first, last


def _others(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Strings of six characters or more, with four digits or an @, outside of the known."""
    for start, end in _strings(text, known):
        value = text[start:end]
        if len(value) >= 6 and ("@" in value or len(_DIGIT.findall(value)) >= 4):
            yield start, end


_SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
_SEEN = pa.struct([*_SPAN, ("value", pa.string()), ("may_be", pa.int32()), ("patterns", pa.list_(pa.string()))])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in parts(batch):
            ids, spans, seen = [], [], []
            for doc, text in zip(part["doc_id"].to_pylist(), part["text"].fill_null("").to_pylist(), strict=True):
                ids.append(f"{doc}:{hashlib.md5(text.encode()).hexdigest()}")
                known = known_formats(text)
                known = sorted([*known, *secrets(text, known)])
                spans.append([{"kind": k, "start": a, "end": b} for a, k, b in known])
                every = [(k, a, b) for a, k, b in known] + [(None, a, b) for a, b in _others(text, known)]
                seen.append(
                    [
                        {"kind": k, "start": a, "end": b, "value": hashlib.md5(text[a:b].encode()).hexdigest(), "patterns": c}
                        | {"may_be": may_be(text[a:b]) if k is None else 1 << k}
                        for k, a, b in every
                        if (c := _contexts(text, a, b))
                    ]
                )
            columns = [part["doc_id"], pa.array(ids, pa.string()), pa.array(spans, pa.list_(_SPAN)), pa.array(seen, pa.list_(_SEEN))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_id", "known", "seen"])


def trusted_patterns(seen: DataFrame) -> DataFrame:
    """(pattern, kind) of the patterns that may introduce new identifiers.

    ``seen``: ``pattern``, ``value``, ``kind`` (null: not known) and ``may_be``. The score
    of a pattern for a kind is the mean score of its values. Known values have 1 for their
    kind and 0 for others; so have unknown ones 0 that don't look like the kind. Any other
    value has the mean of 1, for its looks, and of what its patterns score, so the scores
    settle.
    """
    edges = tables.saved(seen.select("pattern", "value", "kind", "may_be").distinct(), "edges")
    seeds = edges.where("kind is not null")
    support = seeds.groupBy("pattern", "kind").agg(F.count("*").alias("seeds")).where(f"seeds >= {SEEDS}")
    support = tables.saved(support, "support")
    links = tables.saved(edges.join(support.select("pattern", F.col("kind").alias("of")), "pattern"), "supported")
    looks = F.expr("may_be & shiftleft(1, of) > 0")
    fixed = F.when(F.col("kind").isNotNull() | ~looks, (F.coalesce("kind", F.lit(-1)) == F.col("of")).cast("double"))
    patterns = tables.saved(links.groupBy("pattern", "of").agg(F.avg(F.coalesce(fixed, F.lit(1.0))).alias("score")), "patterns")
    change = 1.0
    while change > CHANGE:
        guess = links.where(fixed.isNull()).join(patterns, ["pattern", "of"]).groupBy("value", "of").agg(((F.avg("score") + 1) / 2).alias("guess"))
        scored = links.join(guess, ["value", "of"], "left").groupBy("pattern", "of").agg(F.avg(F.coalesce(fixed, "guess")).alias("next"))
        both = tables.saved(patterns.join(scored, ["pattern", "of"]), "patterns")
        change = both.agg(F.max(F.abs(F.col("next") - F.col("score")))).first()[0] or 0.0
        patterns = both.select("pattern", "of", F.col("next").alias("score"))
    return patterns.where(f"score >= {CONFIDENCE}").select("pattern", F.col("of").alias("kind"))


def _joined(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    one = F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"]))
    return F.array_join(one, ",")


def _number(spans: str, kind: int) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal identifiers.

    Args:
        docs: ``doc_id`` and ``text`` (null: empty); whole texts are searched.

    Returns:
        For each row: ``doc_id``; ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, the
        spans with a known format; ``base_sha256``, a digest of these; ``spans``, all
        spans as kind:start:end in code points; ``n_learned``, those found by context;
        ``n_secret`` and ``secrets``, credentials as start:end. Rows without a doc_id or
        with a repeated one are told apart by their texts.
    """
    runtime.ensure_package_on_executors(docs.sparkSession)
    span = "struct<kind:int,start:long,end:long"
    schema = f"doc_id long, text_id string, known array<{span}>>, seen array<{span},value:string,may_be:int,patterns:array<string>>>"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = tables.saved(texts.mapInArrow(_read, schema), "identifiers")
    seen = found.select("text_id", F.explode("seen").alias("x")).select("text_id", "x.*").withColumn("pattern", F.explode("patterns"))
    trusted = trusted_patterns(seen)
    learned = seen.where("kind is null").drop("kind").join(trusted, "pattern").groupBy("text_id", "start", "end")
    learned = learned.agg(F.min("kind").alias("kind")).groupBy("text_id")
    learned = learned.agg(F.collect_list(F.struct("kind", "start", "end")).alias("learned"))
    none = F.array().cast(f"array<{span}>>")
    rows = found.join(learned, "text_id", "left").withColumn("learned", F.coalesce("learned", none))
    both = F.transform(F.concat("known", "learned"), lambda x: F.struct(x["start"], x["kind"], x["end"]))
    rows = rows.withColumn("all", F.array_sort(both))
    rows = rows.withColumn("secret", F.filter("all", lambda x: x["kind"] == SECRET)).withColumn("spans", F.filter("all", lambda x: x["kind"] != SECRET))
    rows = rows.withColumn("known", F.filter("known", lambda x: x["kind"] != SECRET))
    counts = [_number("known", kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return rows.select(
        "doc_id",
        *counts,
        F.sha2(_joined("known"), 256).alias("base_sha256"),
        _joined("spans").alias("spans"),
        (F.size("spans") - F.size("known")).cast("long").alias("n_learned"),
        F.size("secret").cast("long").alias("n_secret"),
        F.array_join(F.transform("secret", lambda x: F.concat_ws(":", x["start"], x["end"])), ",").alias("secrets"),
    )


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal identifiers in the rows of ``documents``."""
    return personal_data(tables.read(spark, tables_dir, "documents"))
