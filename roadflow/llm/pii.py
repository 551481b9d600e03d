"""Personal data in whole texts: weak labellers vote on candidate spans, in DataFrame functions alone.

Exact patterns give the base spans: e-mail and IP addresses, payment cards and
international phone numbers. Looser patterns give further candidates, such as
local phone numbers, cards with a wrong check digit and addresses spelled with
(at) and (dot). On every candidate a few labellers vote yes, no or nothing: its
form, a list of known endings and prefixes, the words before it, and words that
speak against it. Expectation-maximisation estimates how reliable each labeller
is from how often they agree. Its probabilities train a classifier on features
of the span, which decides on the candidates that are not base spans.

Only counts of equal vote and feature patterns reach the Spark driver; there
are at most a few thousand, whatever the number of texts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds of base spans, in the order in which results list them.
KINDS = ["email", "ip", "card", "phone"]

# Patterns start only where a match of the plain form can start and give nothing back, so
# long runs of one kind of character are read once.
_BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]++)++",
    "card": r"(?<![0-9A-Za-z])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,15}+(?![ -]?[0-9])(?![A-Za-z])",
    "phone": r"(?<![0-9A-Za-z+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z-])",
}
# Known forms: common top-level domains, first octets in public use, card issuers' first digits, area codes.
_KNOWN = {
    "email": r"(?i)(com|org|net|edu|gov|info|io|de|fr|es|uk|eu|it|nl|ch|at)$",
    "ip": r"^(?:[1-9]|[1-9][0-9]|1[0-9]{2}|2[01][0-9]|22[0-3])\.",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^(?:\+|\(?[2-9])",
}
# What every match of a pattern contains; texts without it are not searched.
_HAS = {"email": lambda text: text.contains("@"), "ip": lambda text: text.rlike(r"[0-9]\.[0-9]"),
        "card": lambda text: text.rlike(r"[0-9][ -]?[0-9]"), "phone": lambda text: text.contains("+")}
_HAS_LOOSE = {"email": lambda text: text.contains("at)") | text.contains("at]"), "card": _HAS["card"],
              "phone": lambda text: text.rlike(r"[0-9][ .-][0-9]{4}")}
# Words that often come right before each kind.
_CONTEXT = {
    "email": r"(?i)\b(e-?mail|mail|contact|write to|correo|courriel)\b",
    "ip": r"(?i)\b(ip|host|server|address|client|login)\b",
    "card": r"(?i)\b(card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(phone|tel|call|fax|mobile|cell|telefon|téléphone|teléfono)\b",
}
_AGAINST = r"(?i)\b(version|isbn|issn|order|invoice|ticket|serial|part|section|chapter|token|key|hash|doi)\b"

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
BEFORE = 30
LABELLERS = ["form", "known", "context", "against"]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, as the single element of an array."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _running_totals(lengths: Column, block: int = 256) -> Column:
    """Sum of each element and those before it; by blocks, so long arrays take little more than one pass."""
    def add(total: Column, x: Column) -> Column:
        return total + x

    zero = F.lit(0)
    blocks = F.transform(F.sequence(zero, F.floor((F.size(lengths) - 1) / block).cast("int")),
                         lambda b: F.aggregate(F.slice(lengths, b * block + 1, block), zero, add))
    return _let(blocks, lambda sums: F.transform(lengths, lambda _, i: (
        F.aggregate(F.slice(sums, 1, F.floor(i / block).cast("int")), zero, add)
        + F.aggregate(F.slice(lengths, F.floor(i / block).cast("int") * block + 1, i % block + 1), zero, add))))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits of ``value`` pass the check-digit test of payment cards."""
    def digit(d: Column, i: Column) -> Column:
        own = d.substr(F.length(d) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, own).otherwise(own * 2 - F.when(own > 4, 9).otherwise(0))

    return _let(_digits(value), lambda d: F.aggregate(
        F.sequence(F.lit(0), F.length(d) - 1), F.lit(0), lambda total, i: total + digit(d, i)) % 10 == 0)


def _valid(kind: str, value: Column) -> Column:
    """The test that a match of the exact pattern must pass."""
    return {"email": lambda: F.lit(True), "ip": lambda: value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
            "card": lambda: _luhn(value), "phone": lambda: F.length(_digits(value)).between(8, 15)}[kind]()


def _matches(text: Column, kind: str, pattern: str, exact: bool) -> Column:
    """Spans of one pattern: (kind_no, start, end, base, votes and features), places in code points."""
    def placed(values: Column) -> Column:
        return _let(F.split(text, pattern, -1), lambda gaps: _let(
            _running_totals(F.transform(values, lambda v, i: F.length(v) + F.length(F.get(gaps, i)))),
            lambda ends: F.transform(values, lambda v, i: _span(kind, exact, v, F.get(ends, i), F.get(gaps, i)))))

    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    present = (_HAS if exact else _HAS_LOOSE)[kind](text)
    return F.when(present, _let(values, lambda v: F.when(F.size(v) > 0, placed(v))))


def _span(kind: str, exact: bool, value: Column, end: Column, gap: Column) -> Column:
    before = F.right(gap, F.lit(BEFORE))

    def vote(yes: Column, no: Column) -> Column:
        return F.when(yes, 1).when(no, 0).otherwise(-1)

    valid = _valid(kind, value) if exact or kind == "card" else F.lit(False)
    base = valid if exact else F.lit(False)
    form = vote(valid, F.lit(exact or kind == "card"))
    known = value.rlike(_KNOWN[kind])
    return F.struct(
        F.lit(KINDS.index(kind)).alias("kind_no"), (end - F.length(value)).alias("start"), end.alias("end"),
        base.alias("base"), form.alias("form"), vote(known, ~known).alias("known"),
        vote(before.rlike(_CONTEXT[kind]), F.lit(False)).alias("context"),
        F.when(before.rlike(_AGAINST), 0).otherwise(-1).alias("against"),
        F.least(F.length(value), F.lit(31)).cast("int").alias("length"),
        F.when(before.rlike(r"[:=(<]\s*$"), 1).otherwise(0).alias("lead"))


def candidate_spans(text: Column) -> Column:
    """All candidate spans of a text, by kind and start; an empty array for null and empty texts."""
    found = [_matches(text, k, p, True) for k, p in _BASE.items()] + [_matches(text, k, p, False) for k, p in _LOOSE.items()]
    # A null array stands for no match.
    return F.sort_array(F.flatten(F.filter(F.array(*found), lambda a: a.isNotNull())))


class SpanClassifier:
    """Log-odds per kind and feature value, learned from the labellers' estimated truth."""

    def __init__(self, prior: dict[int, float], weights: dict[tuple[int, str, int], float]):
        self.prior, self.weights = prior, weights

    def accepts(self, span: Column) -> Column:
        """Whether a span is more likely personal data than not; unknown kinds are not."""
        total = F.lit(0.0)
        rules: dict[str, Column] = {}
        for (kind, name, value), weight in sorted(self.weights.items()):
            test = (span["kind_no"] == kind) & (span[name] == value)
            old = rules.get(name)
            rules[name] = F.when(test, weight) if old is None else old.when(test, weight)
        for rule in rules.values():
            total = total + rule.otherwise(0.0)
        prior = F.lit(-1e9)
        for kind, value in self.prior.items():
            prior = F.when(span["kind_no"] == kind, value).otherwise(prior)
        return prior + total > 0


_FEATURES = ["form", "known", "context", "against", "length", "lead"]


def train_span_classifier(spans: DataFrame, spans_col: str = "candidates", rounds: int = 50) -> SpanClassifier:
    """Estimate labeller reliabilities on all candidates and train the classifier on the result.

    Without candidates the classifier accepts nothing.
    """
    span = spans.select(F.explode(spans_col).alias("s")).select("s.*")
    counts = [r.asDict() for r in span.groupBy("kind_no", *_FEATURES).count().collect()]
    # Start from the vote of the majority; a labeller that says nothing has no part in it.
    truth = []
    for row in counts:
        votes = [row[v] for v in LABELLERS if row[v] >= 0]
        truth.append((sum(votes) + 0.5) / (len(votes) + 1))
    for _ in range(rounds):
        right = {v: ([1.0, 1.0], [1.0, 1.0]) for v in LABELLERS}
        share: dict[int, list[float]] = defaultdict(lambda: [1.0, 1.0])
        for row, p in zip(counts, truth, strict=True):
            for true, weight in ((1, p), (0, 1 - p)):
                share[row["kind_no"]][true] += weight * row["count"]
                for v in LABELLERS:
                    if row[v] >= 0:
                        right[v][true][row[v]] += weight * row["count"]
        truth = []
        for row in counts:
            odds = log(share[row["kind_no"]][1] / share[row["kind_no"]][0])
            for v in LABELLERS:
                if row[v] >= 0:
                    yes, no = right[v][1], right[v][0]
                    odds += log(yes[row[v]] / sum(yes)) - log(no[row[v]] / sum(no))
            truth.append(1 / (1 + exp(-max(-30.0, min(30.0, odds)))))
    return _fit_features(counts, truth)


def _fit_features(counts: list[dict], truth: list[float]) -> SpanClassifier:
    """Naive Bayes weights per kind from the estimated truth of each pattern."""
    of: dict[tuple[int, str, int], list[float]] = defaultdict(lambda: [0.5, 0.5])
    total: dict[int, list[float]] = defaultdict(lambda: [1.0, 1.0])
    for row, p in zip(counts, truth, strict=True):
        for true, weight in ((1, p), (0, 1 - p)):
            total[row["kind_no"]][true] += weight * row["count"]
            for name in _FEATURES:
                of[row["kind_no"], name, row[name]][true] += weight * row["count"]
    weights = {key: log(n[1] / total[key[0]][1]) - log(n[0] / total[key[0]][0]) for key, n in of.items()}
    return SpanClassifier({k: log(n[1] / n[0]) for k, n in total.items()}, weights)


def chosen_spans(candidates: Column, classifier: SpanClassifier) -> Column:
    """Base spans, and the other candidates that the classifier accepts and that overlap no base span."""
    base = F.filter(candidates, lambda s: s["base"])
    added = F.filter(candidates, lambda s: ~s["base"] & classifier.accepts(s))
    return _let(base, lambda b: F.sort_array(F.concat(b, F.filter(added, lambda s: ~F.exists(
        b, lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"]))))))


def count_kind(spans: Column, kind: str) -> Column:
    """How many of the spans are of one kind."""
    # A second parameter of the test, even one with a default, would receive the span's place in the array.
    return F.size(F.filter(spans, lambda s: s["kind_no"] == KINDS.index(kind))).cast("long")


def spans_as_text(spans: Column) -> Column:
    """kind:start:end of each span, by kind and start, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind_no"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans become one, of the first one's kind."""
    names = F.array(*map(F.lit, KINDS))
    order = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind_no"])))

    def put(s: Column, ends: Column) -> Column:
        def piece(one: Column, i: Column) -> Column:
            # All i earlier spans have ended where the i-th smallest end is not past this start; it is then the furthest of theirs.
            at = F.when(i == 0, 0).otherwise(F.get(ends, i - 1))
            kind = F.concat(F.lit("<"), F.get(names, one["kind_no"]), F.lit(">"))
            return F.when(one["start"] >= at, F.concat(text.substr(at + 1, one["start"] - at), kind)).otherwise("")

        return F.concat(F.array_join(F.transform(s, piece), ""), text.substr(F.element_at(ends, -1) + 1, F.length(text)))

    ordered_ends = F.sort_array(F.transform(spans, lambda s: s["end"]))
    return F.when(F.size(spans) > 0, _let(order, lambda s: _let(ordered_ends, lambda ends: put(s, ends)))).otherwise(text)
