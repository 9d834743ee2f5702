"""Personal data in texts: exact patterns and a character-level tagger.

The patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
The tagger learns from spans that they label in a bounded sample, some of them
rewritten in ways that no pattern covers, such as a phone number without its
country code. It adds what it finds beside the patterns' spans.

All four kinds hold a digit, an @ sign or an "at" in brackets that stands for it. So
the tagger reads every window of 96 characters that has one of these, and those around
a bracketed "at" as far as an address may reach. Windows overlap by half, and
each character takes its tag from the window in whose middle it lies, so a span
that crosses windows is put together again.

Texts that are null or empty have no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .batches import map_texts
from .tagger import Tagger

KINDS = ("email", "ip", "card", "phone")
SAMPLE = 2000
STEPS = 500
SPAN = 96
REACH = 64  # characters before and after a spelt-out @ that its address may take
SHORTEST = 7  # characters of a span that the tagger may add

_domain = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+").match
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Taking a digit run whole, with or without the rest, keeps long runs linear.
_ip = re.compile(r"[0-9]++(\.[0-9]+\.[0-9]+\.[0-9]+)?").finditer
_card = re.compile(r"[0-9](?:[ -]?[0-9])+").finditer
_phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").finditer
_sign = re.compile(r"[0-9@]").search
_spelt = re.compile(r"[(\[{<] ?at ?[)\]}>]", re.IGNORECASE).finditer
_SPELT = (" (at) ", "(at)", " [at] ", "[at]")

Span = tuple[int, int, int]  # start, index in KINDS, end


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        if found := _domain(text, at):
            start = at
            while start > end and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                end = found.end()
                yield start, 0, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """Spans of the exact patterns, by start and kind."""
    if not _sign(text):
        return []
    spans = list(_emails(text))
    spans += [(m.start(), 1, m.end()) for m in _ip(text) if m[1] and all(
        len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
    for m in _card(text):
        if 12 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    spans += [(m.start(), 3, m.end()) for m in _phone(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(spans)


def codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.minimum(points, 128).astype(np.int64)


def _tags(length: int, spans: list[Span]) -> np.ndarray:
    """0 outside, 2k + 1 at the start of kind k and 2k + 2 within."""
    tags = np.zeros(length, np.int64)
    for start, kind, end in spans:
        tags[start:end] = 2 * kind + 2
        tags[start] = 2 * kind + 1
    return tags


def _rewritten(text: str, spans: list[Span], rng: np.random.Generator) -> tuple[str, list[Span]]:
    """Spans in forms that the patterns miss: a phone without country code, an address with its @ spelt out."""
    parts, out, last, size = [], [], 0, 0
    for start, kind, end in spans:
        if start < last:
            continue
        span = text[start:end]
        if rng.random() < 0.4:
            span = re.sub(r"^\+[0-9]+ ", "", span) if kind == 3 else span
            if kind == 0:
                span = span.replace("@", _SPELT[rng.integers(len(_SPELT))])
        parts += [text[last:start], span]
        size += start - last
        out.append((size, kind, size + len(span)))
        size, last = size + len(span), end
    return "".join(parts) + text[last:], out


def _signs(text: str, read: np.ndarray, reach: int = 0) -> np.ndarray:
    """Places of digits, @ signs and spelt-out ones, these with ``reach`` characters on either side."""
    spelt = [np.arange(max(0, m.start() - reach), min(len(read), m.start() + reach + 1)) for m in _spelt(text)]
    return np.concatenate([np.flatnonzero((read >= 48) & (read < 58) | (read == 64)), *spelt])


def training_batches(texts: list[str], steps: int = STEPS, batch: int = 48) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows around digits and @ signs, also spelt-out ones, with the tags of their labelled spans."""
    rng = np.random.default_rng(4)
    rows, signs = [], []
    for text in texts:
        for round_ in range(2):
            changed, spans = _rewritten(text, pattern_spans(text), rng) if round_ else (text, pattern_spans(text))
            rows.append((codes(changed), _tags(len(changed), spans)))
            signs.append(_signs(changed, rows[-1][0]))
    rows, signs = [r for r, s in zip(rows, signs) if len(s)], [s for s in signs if len(s)]
    for _ in range(steps if rows else 0):
        seen, wanted = np.zeros((2, batch, SPAN), np.int64)
        for i, row in enumerate(rng.integers(0, len(rows), batch)):
            start = max(0, int(rng.choice(signs[row])) - int(rng.integers(0, SPAN)))
            for out, part in zip((seen, wanted), rows[row]):
                out[i, :len(part[start:start + SPAN])] = part[start:start + SPAN]
        yield seen, wanted


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """The tagger's spans in each whole text."""
    half, quarter = SPAN // 2, SPAN // 4
    windows, places, tags = [], [], []
    for i, text in enumerate(texts):
        tags.append(np.zeros(0, np.int64))
        if not _sign(text) and not any(_spelt(text)):
            continue
        read = codes(text)
        tags[i] = np.zeros(len(read), np.int64)
        padded = np.zeros((len(read) // half + 1) * half + half, np.int64)
        padded[quarter:quarter + len(read)] = read
        signs = (_signs(text, read, REACH) + quarter) // half
        for w in np.union1d(signs, signs[signs > 0] - 1).tolist():
            if len(part := padded[w * half:w * half + SPAN]) == SPAN:
                windows.append(part)
                places.append((i, w * half))
    for start in range(0, len(windows), 512):
        found = tagger.decode(np.array(windows[start:start + 512]))[:, quarter:quarter + half]
        for (i, at), own in zip(places[start:start + 512], found):
            tags[i][at:at + half] = own[:len(tags[i]) - at]
    return [_spans(t) for t in tags]


def _spans(tags: np.ndarray) -> list[Span]:
    """Runs of one kind; a start tag within a run begins another span."""
    kinds = (tags + 1) // 2
    edges = np.flatnonzero((np.diff(kinds, prepend=0) != 0) | ((tags % 2 == 1) & (np.roll(tags, 1) != tags)))
    ends = np.append(edges[1:], len(tags))
    return [(int(a), int(kinds[a]) - 1, int(b)) for a, b in zip(edges, ends) if kinds[a] and b - a >= SHORTEST]


def train(documents: DataFrame, key: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> Tagger:
    """Fit a tagger on at most ``sample`` texts with digits or @ signs."""
    chosen = documents.filter(F.col(text).rlike("[0-9@]")).select(F.col(key).alias("id")).orderBy(
        F.xxhash64("id"), "id").limit(sample)  # the limit bounds what is broadcast and what the driver gets
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id").collect()
    return Tagger(2 * len(KINDS) + 1).fit(training_batches([r.text for r in sorted(rows, key=lambda r: r.id)]))


def find_personal_data(documents: DataFrame, tagger: Tagger, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``spans``: kind, start, end (code points) and whether a pattern found it."""
    shared = documents.sparkSession.sparkContext.broadcast(tagger)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("exact", pa.bool_())]))

    def compute(texts: list[str]) -> list:
        out = []
        for text, tagged in zip(texts, tagged_spans(texts, shared.value)):
            exact = pattern_spans(text)
            taken = np.zeros(len(text) + 1 if exact else 0, bool)
            for a, _, b in exact:
                taken[a:b] = True
            spans = [(*s, True) for s in exact] + [(*s, False) for s in tagged if not taken[s[0]:s[2]].any()]
            out.append([{"kind": KINDS[k], "start": a, "end": b, "exact": e} for a, k, b, e in sorted(spans)])
        return [pa.array(out, kind)]

    return map_texts(documents, key, text, compute, "spans array<struct<kind:string,start:int,end:int,exact:boolean>>")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document; the counts are those of the exact patterns."""
    documents = read_table(spark, folder, "documents")
    exact = F.filter("spans", lambda s: s.exact)

    def count(kind: str):
        return F.size(F.filter(exact, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return find_personal_data(documents, train(documents)).select(
        "doc_id", *map(count, KINDS),
        F.sha2(written(exact), 256).alias("base_sha256"), written("spans").alias("spans"))
