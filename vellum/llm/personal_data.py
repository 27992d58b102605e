"""Finding personal data: fixed patterns, and a semi-Markov conditional random field for other spellings.

The patterns give the base spans, which always stay.  The random field looks at
the parts of a text with digits or at-signs, and at the words beside an at-sign that stands apart.  It scores whole candidate spans of
up to :data:`LONGEST` tokens by their features and chooses boundaries and kinds jointly by dynamic programming.  It is
trained on the base spans of a bounded sample, each also written in
other usual ways, and adds spans that no pattern matches.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.llm.texts import pieces, short_batches

KINDS = ("email", "ip", "card", "phone")
#: A span has at most so many tokens: the longest card number, written in pairs.
LONGEST = 10
#: So many documents with personal data, and so many lines of them, are used for training.
SAMPLE_DOCS, SAMPLE_REGIONS = 2000, 600
#: A span is added if the model gives it at least this probability.
SURE = 0.95

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: A match begins where a run of digits does and takes whole runs, so long numbers are read once.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: What may be personal data in other spellings: digits, at-signs and written-out at-signs.
MARK = re.compile(r"[0-9@]|[(\[]at[)\]]")
TOKEN = re.compile(r"\S+")
#: The next token on the same line.
AFTER = re.compile(r"[ \t]+(\S+)")
AT = re.compile(r"@|[(\[]at[)\]]")
#: A whole e-mail address, its at-sign written in any way.
ADDRESS = re.compile(rf"[\w.%+-]+[ \t]*(?:{AT.pattern})[ \t]*[\w-]+(?:\.[\w-]+)+")

#: Numbers of other kinds, made up to teach the model what to leave alone.
OTHER_NUMBERS = """2024-01-05 12:30
05.01.2024 18:45:10
2016-12-31T23:59:59
978-3-16-148410-0
isbn 978-0-306-40615-7
1,234,567.89 12,500.00
3.11.2 10.15.7
1999-2004 2010-2012
1200300 4500600
12:30:45.123456
100 200 300 400
10 20 30 40 50 60
12 15 18 21 24 27 30
0.12345678 3.14159265"""

#: (kind, start, end) in code points.
Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """All leftmost matches of :data:`EMAIL`, looked for around the at-signs only."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        if found := EMAIL.match(text, start):
            yield found.span()
            last = found.end()
        at = text.find("@", max(at + 1, last))


def base_spans(text: str) -> list[Span]:
    """Matches of the patterns that pass their checks, by kind and then by start."""
    found = [(0, *span) for span in emails(text)] if "@" in text else []
    for m in IP.finditer(text):
        if all(len(digits := part.lstrip("0")) < 4 and int(digits or 0) < 256 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(number := digits_of(m[0])) <= 19 and luhn(number):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return found


def regions(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring tokens that each hold a mark or stand beside an at-sign set apart, as spans of tokens."""
    run: list[tuple[int, int]] = []
    last = 0
    while mark := MARK.search(text, last):
        start = mark.start()
        while start > last and not text[start - 1].isspace():
            start -= 1
        end = TOKEN.match(text, start).end()
        found = [(start, end)]
        if at := AT.search(text, start, end):
            if at.start() == start and (before := _token_before(text, start)):
                found.insert(0, before)
            if at.end() == end and (after := AFTER.match(text, end)):
                found.append(after.span(1))
        if run and text[run[-1][1] : found[0][0]].strip(" \t"):
            yield run
            run = []
        run += [token for token in found if not run or token[0] >= run[-1][1]]
        last = end
    if run:
        yield run


def _token_before(text: str, at: int) -> tuple[int, int] | None:
    """The token before a place, on the same line."""
    end = at
    while end and text[end - 1] in " \t":
        end -= 1
    start = end
    while start and not text[start - 1].isspace():
        start -= 1
    return (start, end) if start < end < at else None


def trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """A span without the quotes, brackets and punctuation around it."""
    while start < end and (text[start] in "\"'[{<=" or text[start] == "(" and ")" not in text[start:end]):
        start += 1
    while start < end and (text[end - 1] in "\"'.,;:!?]}>" or text[end - 1] == ")" and "(" not in text[start:end]):
        end -= 1
    return start, end


def features(span: str, tokens: int) -> list[int]:
    """Numbers of the features that a whole span has."""
    digits = digits_of(span)
    n = len(digits)
    at = AT.search(span)
    parts = span.split(".")
    letters = any(c.isalpha() for c in (AT.sub("", span) if at else span))
    groups = re.split(r"[^0-9]+", span)
    has = [
        True,
        n < 7,
        7 <= n < 9,
        9 <= n < 13,
        13 <= n < 16,
        16 <= n < 20,
        n >= 20,
        13 <= n < 20 and luhn(digits),
        len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) < 4 and int(p) < 256 for p in parts),
        at is not None,
        at is not None and "." in span[at.end() :].strip(".") and at.start() > 0,
        span[:1] == "+",
        letters,
        not letters and at is None and bool(re.search(r"[^0-9 ().+-]", span)),
        n > 4 and max(map(len, groups)) <= 4 and len(groups) > 2,
        tokens > 1,
        tokens > 2,
        tokens > 3,
        not span or not (span[0].isalnum() or span[0] in "+("),
        span[:1].isdigit() and min(len(g) for g in groups if g) == 1,
        re.match(r"[12][0-9]{3}-[01][0-9]|[0-3][0-9][.][01][0-9][.]", span) is not None,
        at is not None and any(len(side.split()) > 1 for side in (span[: at.start()], span[at.end() :])),
        span[:1] == "0",
        n == 10 and span[:1] == "0" and [len(g) for g in groups] == [2] * 5,
        tokens > 5,
        len(groups) > 3 and max(map(len, groups)) <= 2,
        span[:2] == "00" and 10 < n < 16,
        [len(g) for g in groups if g] == [3, 3, 4],
        at is not None and ADDRESS.fullmatch(span) is not None,
    ]
    return [k for k, value in enumerate(has) if value]


FEATURES = 29
#: (start token, end token, start, end, features)
Candidate = tuple[int, int, int, int, list[int]]


def candidates(text: str, tokens: list[tuple[int, int]]) -> list[Candidate]:
    """All spans of up to :data:`LONGEST` tokens, by end."""
    out = []
    for end in range(1, len(tokens) + 1):
        for start in range(max(0, end - LONGEST), end):
            a, b = trimmed(text, tokens[start][0], tokens[end - 1][1])
            if a < b:
                out.append((start, end, a, b, features(text[a:b], end - start)))
    return out


def _add(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    high, low = (a, b) if a > b else (b, a)
    return high + log(1 + exp(low - high))


def chances(found: list[Candidate], weights: list[list[float]], n: int) -> list[list[float]]:
    """Probability of each candidate as each kind, over all ways to cut the region into spans and other tokens."""
    scores = [[sum(map(own.__getitem__, c[4])) for own in weights] for c in found]
    forward, backward = [0.0] * (n + 1), [0.0] * (n + 1)
    at = 0
    for end in range(1, n + 1):
        forward[end] = forward[end - 1]
        while at < len(found) and found[at][1] == end:
            for score in scores[at]:
                forward[end] = _add(forward[end], forward[found[at][0]] + score)
            at += 1
    by_start = sorted(range(len(found)), key=lambda k: -found[k][0])
    at = 0
    for start in range(n - 1, -1, -1):
        backward[start] = backward[start + 1]
        while at < len(found) and found[by_start[at]][0] == start:
            for score in scores[by_start[at]]:
                backward[start] = _add(backward[start], backward[found[by_start[at]][1]] + score)
            at += 1
    return [[exp(min(0.0, forward[c[0]] + s + backward[c[1]] - forward[n])) for s in own] for c, own in zip(found, scores)]


def best(found: list[Candidate], weights: list[list[float]], n: int) -> list[tuple[int, int]]:
    """The candidates, with kinds, of the best way to cut the region."""
    top, step = [0.0] * (n + 1), [None] * (n + 1)
    at = 0
    for end in range(1, n + 1):
        top[end] = top[end - 1]
        while at < len(found) and found[at][1] == end:
            for kind, own in enumerate(weights):
                score = top[found[at][0]] + sum(map(own.__getitem__, found[at][4]))
                if score > top[end]:
                    top[end], step[end] = score, (at, kind)
            at += 1
    out, end = [], n
    while end:
        if step[end]:
            out.append(step[end])
            end = found[step[end][0]][0]
        else:
            end -= 1
    return out[::-1]


def rewritten(kind: int, span: str) -> list[str]:
    """Other usual spellings of a span: at-signs written out, numbers with other separators or without the plus sign."""
    if kind == 0:
        return [span.replace("@", at) for at in ("(at)", "[at]", " (at) ", " [at] ")]
    digits = digits_of(span)
    if kind == 2:
        groups = [digits[k : k + 4] for k in range(0, len(digits), 4)]
        return [".".join(groups), "/".join(groups), "-".join(groups)]
    if kind == 3:
        ten = digits[-10:]
        pairs = [f"0{digits[-9:]}"[k : k + 2] for k in range(0, 10, 2)]
        return [" ".join(pairs), ".".join(pairs), f"({ten[:3]}) {ten[3:6]}-{ten[6:]}", f"{ten[:3]}-{ten[3:6]}-{ten[6:]}", f"{ten[:3]}.{ten[3:6]}.{ten[6:]}", f"00{digits[:2]} {digits[2:5]} {digits[5:]}", f"00{digits[:2]} {' '.join([pairs[0][1:], *pairs[1:]])}"]
    return []


def trained(texts: list[str], rounds: int = 20) -> list[list[float]]:
    """Weights by kind and feature that make the base spans of the texts, and their rewritings, most probable."""
    examples = []
    for text in [*OTHER_NUMBERS.splitlines() * 5, *texts]:
        base = base_spans(text)
        for tokens in regions(text):
            start, end = tokens[0][0], tokens[-1][1]
            inside = [s for s in base if s[1] < end and s[2] > start]
            if not inside and ADDRESS.search(text, start, end):
                continue  # an address in another spelling is no example of what to leave alone
            forms = [(text, tokens, inside)]
            if len(inside) == 1:
                kind, a, b = inside[0]
                for other in rewritten(kind, text[a:b]):
                    line = text[start:a] + other + text[b:end]
                    forms.append((line, [m.span() for m in TOKEN.finditer(line)], [(kind, a - start, a - start + len(other))]))
            for line, own, spans in forms:
                if len(own) > 40:
                    continue
                found = candidates(line, own)
                gold = {(a, b): kind for kind, a, b in spans}
                if len(gold) == len(spans) == sum((c[2], c[3]) in gold for c in found):
                    examples.append((found, [gold.get((c[2], c[3])) for c in found], len(own)))
        if len(examples) >= 4 * SAMPLE_REGIONS:
            break
    weights = np.zeros((len(KINDS), FEATURES))
    weights[:, 0] = -3.0
    squares = np.full(weights.shape, 1e-3)
    for _ in range(rounds):
        for found, gold, n in examples:
            slope = -1e-4 * weights
            for c, kind, chance in zip(found, gold, chances(found, weights.tolist(), n)):
                for k, p in enumerate(chance):
                    if abs(miss := (k == kind) - p) > 1e-4:
                        slope[k, c[4]] += miss
            squares += slope**2
            weights += 0.5 * slope / np.sqrt(squares)
    return weights.tolist()


def added_spans(text: str, base: list[Span], weights: list[list[float]]) -> list[Span]:
    """Spans that the model finds and that touch no base span."""
    out = []
    taken: list[tuple[int, int]] = []
    for _, start, end in sorted(base, key=lambda s: s[1]):
        if taken and start < taken[-1][1]:
            start, end = taken[-1][0], max(taken.pop()[1], end)
        taken.append((start, end))
    ends = [end for _, end in taken]

    def is_free(start: int, end: int) -> bool:
        at = bisect_right(ends, start)
        return at == len(taken) or taken[at][0] >= end

    for tokens in regions(text):
        free = [t for t in tokens if is_free(*t)]
        if not free or max(len(digits_of(text[free[0][0] : free[-1][1]])), 7 * bool(AT.search(text, free[0][0], free[-1][1]))) < 7:
            continue
        found = candidates(text, tokens)
        chance = None
        for at, kind in best(found, weights, len(tokens)):
            start, end = found[at][2:4]
            if is_free(start, end):
                chance = chance or chances(found, weights, len(tokens))
                if chance[at][kind] >= SURE:
                    out.append((kind, start, end))
    return out


def learned(docs: DataFrame, text: str = "text") -> Broadcast:
    """The model, trained on up to :data:`SAMPLE_DOCS` texts of ``docs`` and sent to every executor.

    The texts with the smallest hashes are looked through, some thirty times as many as are used, so reruns agree and a task gives
    only its share of them.  Without any personal data to learn from, only base spans are found.
    """
    mark = F.xxhash64(F.col(text).cast("string"))
    looked_through = min(1.0, 32 * SAMPLE_DOCS / max(docs.count(), 1))
    some = docs.where(mark <= F.lit(min(int((2 * looked_through - 1) * 2**63), 2**63 - 1))).select(F.col(text).cast("string").alias("text"), mark.alias("mark"))
    marked = some.where(F.col("text").rlike("@|[0-9]{4}|[0-9][.][0-9]") & (F.length("text") < 20_000))
    sample = marked.orderBy("mark", "text").limit(SAMPLE_DOCS).select("text").toArrow()
    return docs.sparkSession.sparkContext.broadcast(trained(sample.column("text").to_pylist()))


def spans_of(text: str | None, weights: list[list[float]]) -> list[tuple[int, int, int, bool]]:
    """All spans of a text as kind, start, end and whether a pattern found it, in this order."""
    if not text:
        return []
    base = base_spans(text)
    return sorted([*((*s, True) for s in base), *((*s, False) for s in added_spans(text, base, weights))])


def span_finder(docs: DataFrame, text: str = "text") -> Callable[[Column], Column]:
    """Trains on a bounded sample of ``docs`` and returns a function from a text column to its spans.

    The spans are an array of ``kind``, ``start``, ``end`` (code points, end exclusive) and ``base``, ordered by kind as in
    :data:`KINDS` and then by start.  A null or empty text has none.
    """
    short_batches(docs.sparkSession)
    weights = learned(docs, text)

    @F.arrow_udf("array<struct<kind: string, start: int, end: int, base: boolean>>")
    def spans(column: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "base": pa.bool_()}))
        found = (spans_of(value, weights.value) for value in _texts(column))
        return pa.array([[{"kind": KINDS[k], "start": a, "end": b, "base": own} for k, a, b, own in row] for row in found], kind)

    return lambda column: spans.asNondeterministic()(column.cast("string"))


def masked(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with each span of personal data replaced by its kind in brackets, such as ``[EMAIL]``.

    All columns stay; a null text stays null.  Where spans overlap, one mark stands for all of them.
    """
    short_batches(docs.sparkSession)
    weights = learned(docs, text)

    @F.arrow_udf("string")
    def mask(column: pa.Array) -> pa.Array:
        done = []
        for value in _texts(column):
            for start, end, kind in reversed(_joined(spans_of(value, weights.value))):
                value = f"{value[:start]}[{KINDS[kind].upper()}]{value[end:]}"
            done.append(value)
        return pa.array(done, pa.string())

    return docs.withColumn(text, mask(docs[text].cast("string")))


def _texts(column: pa.Array) -> Iterator[str | None]:
    """The texts of a column, a few at a time in Python's memory."""
    for piece in pieces([pa.RecordBatch.from_arrays([column], ["text"])]):
        yield from piece.column("text").to_pylist()


def _joined(spans: list[tuple[int, int, int, bool]]) -> list[tuple[int, int, int]]:
    """Spans as start, end and kind in order of start, overlapping ones as one."""
    out: list[tuple[int, int, int]] = []
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if out and start < out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end), out[-1][2])
        else:
            out.append((start, end, kind))
    return out
