"""Credentials in texts, found through a trigram index.

Each rule is a regular expression. From it follows a Boolean query over trigrams: strings that any
match must hold, as alternatives of trigrams that must all occur. The index lists, for every trigram
that some query asks for, the documents that hold it. Intersecting these lists leaves the documents
that a rule may match, and only their texts are searched with it. Rules whose matches need no
particular trigram search every text.

Everything that touches the documents is built from Spark's own functions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridebuckets.llm.common import broadcast_if_small, checkpointed, text_or_empty

#: Most alternative strings followed through one expression before it is split there.
ALTERNATIVES = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, the group that holds the secret, and that group's least length."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: What may stand between a key's lines: white space, written-out line ends, and marks of quotes and comments.
BETWEEN = r"""(?:\\[nrt]|[\s\\"'>#*|,-])"""
#: Header lines, full lines and the short last lines of a key. Repeats never give back what they took, so
#: a key of any length is matched in one go.
KEY_HEADERS = rf"(?:{BETWEEN}++[A-Z][A-Za-z-]*+: [^\r\n\\]*+)*+"
KEY_LINES = rf"(?:{BETWEEN}++[A-Za-z0-9+/]{{20,}}+={{0,2}}+)"
KEY_TAIL = rf"""(?:{BETWEEN}++=?[A-Za-z0-9+/]++={{0,2}}+(?![^\r\n\\"'])){{0,2}}+"""
KEY_NAME = r"[A-Z ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
#: A private key from its BEGIN to its END line, if only its own lines lie between; without an END, to
#: the end of its lines; and the BEGIN mark alone where no key follows.
PRIVATE_KEY = (
    rf"-----BEGIN {KEY_NAME}(?:{KEY_HEADERS}{KEY_LINES}*+{KEY_TAIL}{BETWEEN}++(?<=-----)END {KEY_NAME}"
    rf"|{KEY_HEADERS}{KEY_LINES}++{KEY_TAIL})?+"
)
RULES = (
    *BASE_RULES,
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)


def needed_strings(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case strings; each match of ``pattern`` holds at least one string of every set."""
    found: list[frozenset[str]] = []

    def flush(strings: set[str]) -> set[str]:
        if all(len(s) >= 3 for s in strings):
            found.append(frozenset(s for s in strings if not any(o != s and o in s for o in strings)))
        return {""}

    def spelled(items) -> set[str] | None:
        """All strings that a part of the expression can match, if they are few."""
        strings = {""}
        for kind, value in items:
            name = str(kind)
            if name == "LITERAL":
                own = {chr(value).lower()}
            elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
                own = {chr(v).lower() for _, v in value}
            elif name == "SUBPATTERN":
                own = spelled(value[-1])
            elif name == "BRANCH":
                parts = [spelled(part) for part in value[1]]
                own = None if None in parts else set().union(*parts)
            elif name == "MAX_REPEAT" and value[1] == 1:
                own = spelled(value[2])
                own = own if own is None or value[0] else own | {""}
            else:
                own = None
            if own is None or len(strings) * len(own) > ALTERNATIVES:
                return None
            strings = {a + b for a, b in product(strings, own)}
        return strings

    # The standard library's own parser reads the expression.
    strings = {""}
    for item in re._parser.parse(pattern):
        own = spelled([item])
        if own is None or len(strings) * len(own) > ALTERNATIVES:
            strings = flush(strings)
            own = own or {""}
        strings = {a + b for a, b in product(strings, own)}
    flush(strings)
    return found


def trigrams(text: str) -> set[str]:
    """All runs of three characters in ``text``."""
    return {text[n : n + 3] for n in range(len(text) - 2)}


def may_match(rule: Rule, held: Column) -> Column:
    """The rule's Boolean query over the trigrams that a document holds."""
    all_of = lambda s: reduce(Column.__and__, [F.array_contains(held, g) for g in sorted(trigrams(s))])
    clauses = [reduce(Column.__or__, [all_of(s) for s in sorted(c)]) for c in needed_strings(rule.pattern)]
    return reduce(Column.__and__, clauses)


def row_key(doc_id: Column, text: Column) -> Column:
    """What a row goes by in the index: its id, or a hash of its text if it has none.

    Rows that share a key share candidates, which costs a search but changes no result.
    """
    return F.coalesce(doc_id, F.xxhash64(text))


def trigram_index(docs: DataFrame, wanted: Iterable[str]) -> DataFrame:
    """Postings (key, trigram): which rows hold each of the ``wanted`` lower-case trigrams."""
    lowered = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("key"), F.lower("text").alias("lowered"))
    held = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(g)), F.lit(g)) for g in sorted(wanted)]))
    return lowered.select("key", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Per row that some rule may match by its trigrams: its key and the kinds of these rules."""
    rules = list(rules)
    wanted = {g for r in rules for clause in needed_strings(r.pattern) for s in clause for g in trigrams(s)}
    held = trigram_index(docs, wanted).groupBy("key").agg(F.collect_set("trigram").alias("held"))
    kinds = F.array_compact(F.array(*[F.when(may_match(r, F.col("held")), F.lit(r.kind)) for r in rules]))
    return held.select("key", kinds.alias("kinds")).where(F.size("kinds") > 0)


def matches(text: Column, rule: Rule) -> Column:
    """The (start, stop) of the rule's matches in ``text``, leftmost first, those too short left out.

    A match starts where the text before it ends, so the texts between matches give the places.
    """
    whole, secret = f"({rule.pattern})", F.lit(rule.group + 1)
    # A leading flag stays in front of the added group.
    if rule.pattern.startswith("(?i)"):
        whole = f"(?i)({rule.pattern[4:]})"
    lengths = F.arrays_zip(
        F.transform(F.split(text, whole), lambda part: F.length(part)).alias("before"),
        F.transform(F.regexp_extract_all(text, F.lit(whole), F.lit(1)), lambda m: F.length(m)).alias("own"),
        F.transform(F.regexp_extract_all(text, F.lit(whole), secret), lambda m: F.length(m)).alias("secret"),
    )
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int>>").alias("spans"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["before"]
        stop = start + F.coalesce(part["own"], F.lit(0))
        span = F.array(F.struct(start.alias("start"), stop.alias("stop")))
        spans = F.when(part["secret"] >= rule.least, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(stop.alias("at"), spans.alias("spans"))

    return F.aggregate(lengths, empty, step, lambda state: state["spans"])


def find_secrets(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: Iterable[Rule] = RULES,
    whole_rows: bool = False,
) -> DataFrame:
    """doc_id, text and spans of every row: an array of (start, kind_order, stop, kind), sorted.

    Places count characters (code points), the stop is exclusive, and ``kind_order`` is the rule's
    place in ``rules``. A null text counts as empty and has no span. Repeated rows, and rows with a
    null id, each get their result. ``whole_rows`` adds the input's columns as one struct, ``row``.
    """
    rules = list(rules)
    indexed = [r for r in rules if needed_strings(r.pattern)]
    rows = text_or_empty(docs, id_col, text_col)
    chosen = broadcast_if_small(checkpointed(candidates(rows, indexed)))
    rows = text_or_empty(docs, id_col, text_col, whole_rows)
    rows = rows.join(chosen, row_key(rows["doc_id"], rows["text"]) == chosen["key"], "left")

    none = F.array().cast("array<struct<start:int,kind_order:int,stop:int,kind:string>>")

    def spans(order: int, rule: Rule) -> Column:
        worth = F.array_contains("kinds", rule.kind) if rule in indexed else F.col("text").rlike(rule.pattern)
        labelled = F.transform(
            matches(F.col("text"), rule),
            lambda s: F.struct(
                s["start"].alias("start"),
                F.lit(order).alias("kind_order"),
                s["stop"].alias("stop"),
                F.lit(rule.kind).alias("kind"),
            ),
        )
        return F.when(worth, labelled).otherwise(none)

    found = [spans(order, rule) for order, rule in enumerate(rules)]
    kept_row = ["row"] if whole_rows else []
    return rows.select("doc_id", "text", *kept_row, F.sort_array(F.concat(*found)).alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans are replaced as one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def step(state: Column, span: Column) -> Column:
        before = F.substr(text, state["at"] + 1, span["start"] - state["at"])
        fresh = span["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], span["stop"]).alias("at"),
            F.when(fresh, F.concat(state["done"], before, F.lit(mark))).otherwise(state["done"]).alias("done"),
        )

    rest = lambda state: F.concat(state["done"], F.substr(text, state["at"] + 1))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, rest))
