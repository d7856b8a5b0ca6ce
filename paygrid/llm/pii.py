"""Personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers.

Rules find what has the usual form. A character tagger, trained on what the
rules find in a sample of documents and on other ways of writing the same
things, adds what the rules miss, such as numbers side by side or without their
usual marks. What it finds must pass the same checks on digits.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.llm.pii_model import Tagger, encode
from paygrid.llm.text import text_column

Span = tuple[str, int, int]

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = string.ascii_letters + string.digits + "._%+-"
NUMBERS = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TRIGGER = re.compile(r"[0-9@]")
WORD = re.compile(r"[^\s()<>\[\]{}]*+")
NEXT_WORD = re.compile(r"[\s()<>\[\]{}]*+[^\s()<>\[\]{}]*+")

WINDOW, OVERLAP, MARGIN = 64, 32, 16
BATCH = 256
TRAINING_DOCUMENTS = 1000
TRAINING_WINDOWS = 4


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def passes(kind: str, text: str, checksum: bool = True) -> bool:
    """Whether the digits of a find of this kind can be right."""
    digits = re.sub(r"[^0-9]", "", text)
    if kind == "ip":
        parts = re.findall(r"[0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in parts)
    if kind == "card":
        return 13 <= len(digits) <= 19 and (not checksum or luhn(digits))
    return kind == "email" or 9 <= len(digits) <= 15


def find_by_rule(text: str, checksum: bool = True) -> list[Span]:
    """Leftmost matches that don't overlap within a kind; those that fail their check are dropped, without another try."""
    found, at = [], 0
    while (sign := text.find("@", at)) >= 0:  # from sign to sign, so that long runs of letters are read once
        start = at + len(text[at:sign].rstrip(LOCAL))
        domain = DOMAIN.match(text, sign + 1) if start < sign else None
        if domain:
            found.append(("email", start, domain.end()))
        at = domain.end() if domain else sign + 1
    for run in NUMBERS.finditer(text):
        parts = [m.span() for m in re.finditer(r"[0-9]+", run[0])] if run[0].count(".") >= 3 else []
        found += [("ip", run.start() + parts[i][0], run.start() + parts[i + 3][1]) for i in range(0, len(parts) - 3, 4)]
    for kind, pattern in (("card", CARD), ("phone", PHONE)):
        found += [(kind, *m.span()) for m in pattern.finditer(text)]
    return [s for s in found if passes(s[0], text[s[1] : s[2]], checksum)]


def restyle(kind: str, text: str, chance: random.Random) -> str:
    """Another way to write the same data."""
    if kind == "email":
        return chance.choice((text, text.replace("@", " @ "), text.replace("@", "(@)")))
    if kind == "ip":
        return chance.choice((text, text.replace(".", " . "), text.replace(".", "[.]")))
    digits = re.sub(r"[^0-9]", "", text)
    if kind == "card":
        return chance.choice((text, digits, ".".join(digits[i : i + 4] for i in range(0, len(digits), 4)), "  ".join(digits[i : i + 4] for i in range(0, len(digits), 4))))
    return chance.choice((text, text.lstrip("+"), "/".join((text[:-9], text[-8:])), f"({digits[:-7]}) {digits[-7:-4]}-{digits[-4:]}"))


def training_windows(text: str, count: int = TRAINING_WINDOWS) -> list[tuple[str, list[int]]]:
    """Windows of a text with the tag of every character, for up to ``count`` of the rules' finds.

    Each comes as it stands and restyled, alone or twice in a row.
    """
    made, chance = [], random.Random(len(text))
    spans = sorted({s[1:]: s for s in find_by_rule(text, checksum=False)}.values(), key=lambda s: s[1])
    for kind, start, end in spans[:count]:
        tag = 1 + 2 * KINDS.index(kind)
        for again in (1, 1, 2):
            pieces = [restyle(kind, text[start:end], chance) for _ in range(again)]
            before = text[max(0, start - chance.randrange(4, 40)) : start]
            content, tags = before, [0] * len(before)
            for i, piece in enumerate(pieces):
                content, tags = content + " " * (i > 0) + piece, tags + [0] * (i > 0) + [tag] + [tag + 1] * (len(piece) - 1)
            after = text[end : end + WINDOW]
            made.append(((content + after)[:WINDOW].ljust(WINDOW), (tags + [0] * WINDOW)[:WINDOW]))
    for m in list(TRIGGER.finditer(text))[:count]:  # digits that are no personal data
        low = max(0, m.start() - WINDOW // 2)
        if not any(a < low + WINDOW and low < b for _, a, b in spans):
            made.append((text[low : low + WINDOW].ljust(WINDOW), [0] * WINDOW))
    return made


def train(windows: list[tuple[str, list[int]]], steps: int = 300) -> Tagger | None:
    """A tagger for windows with labelled characters; None if nothing in them is labelled."""
    if not any(any(tags) for _, tags in windows):
        return None
    return Tagger(1 + 2 * len(KINDS)).fit(np.stack([encode(t) for t, _ in windows]), np.array([t for _, t in windows]), steps)


def find_by_model(text: str, model: Tagger) -> list[Span]:
    """Finds of the tagger that pass their checks.

    Every kind holds a digit or an at sign, so only the surroundings of those
    are read. Tags are chosen for a whole stretch at once.
    """
    found = []
    for low, high in _stretches(text):
        tags = model.best_tags(_scores(text[low:high], model))
        at, size = 0, high - low
        while at < size:
            end = at + 1
            if tags[at]:
                kind = (tags[at] - 1) // 2
                while end < size and tags[end] == 2 + 2 * kind:
                    end += 1
                found.append((KINDS[kind], low + at, low + end))
            at = end
    return [s for s in found if passes(s[0], text[s[1] : s[2]]) and (s[0] != "email" or DOMAIN.search(text, *s[1:]) and "@" in text[s[1] : s[2]])]


def _scores(stretch: str, model: Tagger) -> Iterator[np.ndarray]:
    """The tag scores of each character, from overlapping windows.

    Where windows overlap, their scores are averaged, with more weight for the
    window that has the character nearer to its middle. Only one batch of
    windows is in memory, whatever the length of the stretch.
    """
    step, last = WINDOW - OVERLAP, max(1, len(stretch) - OVERLAP)
    weight = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(float)[:, None]
    open_total, open_weight = np.zeros((OVERLAP, len(model.p["out_bias"]))), np.zeros((OVERLAP, 1))
    for first in range(0, last, BATCH * step):
        starts = np.arange(0, min(last - first, BATCH * step), step)
        size = starts[-1] + WINDOW
        codes = encode(stretch[first : first + size])
        codes = np.pad(codes, (0, size - len(codes)))
        total, weights = (np.pad(x, ((0, size - OVERLAP), (0, 0))) for x in (open_total, open_weight))
        for start, scores in zip(starts, model.scores(codes[starts[:, None] + np.arange(WINDOW)]), strict=True):
            total[start : start + WINDOW] += scores * weight
            weights[start : start + WINDOW] += weight
        done = len(starts) * step if first + BATCH * step < last else len(stretch) - first
        yield from total[:done] / weights[:done]
        open_total, open_weight = total[done:], weights[done:]


def _stretches(text: str) -> list[tuple[int, int]]:
    """Parts of a text around its words with digits or at signs; near ones are joined.

    A part holds at least one more word on either side, past any space or
    bracket, and ends with a whole word.
    """
    parts: list[tuple[int, int]] = []
    backwards, at = text[::-1], 0
    while m := TRIGGER.search(text, at):
        at, high = _reach(text, m.end())
        low = len(text) - _reach(backwards, len(text) - m.start())[1]
        while parts and low <= parts[-1][1]:
            before = parts.pop()
            low, high = min(low, before[0]), max(high, before[1])
        parts.append((low, high))
    return parts


def _reach(text: str, at: int) -> tuple[int, int]:
    """Where the word at ``at`` ends, and where the words near its end do."""
    end = WORD.match(text, at).end()
    return end, max(NEXT_WORD.match(text, end).end(), WORD.match(text, min(end + MARGIN, len(text))).end())


def find(text: str, model: Tagger | None) -> tuple[list[Span], list[Span]]:
    """What the rules find, and with it what only the tagger finds; both by kind and place."""
    order = lambda s: (KINDS.index(s[0]), s[1])
    base = sorted(find_by_rule(text), key=order)
    taken = np.zeros(len(text) + 1, bool)
    for _, a, b in base:
        taken[a:b] = True
    added = [s for s in find_by_model(text, model) if not taken[s[1] : s[2]].any()] if model else []
    return base, sorted(base + added, key=order)


def learn(documents: DataFrame, sample: int = TRAINING_DOCUMENTS) -> Tagger | None:
    """A tagger trained on about ``sample`` documents with digits or at signs, chosen by a hash of their ids (of their texts where those are missing), and a few windows of each."""
    candidates = documents.select("doc_id", "text").filter(F.col("text").rlike("[0-9@]"))
    share = min(1.0, sample / max(1, candidates.count()))
    chosen = candidates.filter(F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text")), F.lit("pii")), F.lit(1 << 30)) < math.ceil(share * (1 << 30)))
    cut = text_column(lambda t: ([{"text": w, "tags": x} for w, x in training_windows(t.decode())],), "w array<struct<text:string,tags:array<int>>>", "text")
    rows = chosen.select(cut.alias("c")).select(F.inline("c.w")).collect()
    return train(sorted((r["text"], r["tags"]) for r in rows))


def personal_data(documents: DataFrame, model: Tagger | None) -> DataFrame:
    """``documents`` as column ``document``, with ``found``: the spans by rule and all spans, as kind, start and end in code points.

    Null and empty texts hold nothing.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def search(content: bytes | None) -> tuple[list[dict], list[dict]]:
        if not content or not re.search(rb"[0-9@]", content):
            return [], []
        return tuple([{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in find(content.decode(), shared.value))

    spans = "array<struct<kind:string,start:int,end:int>>"
    return documents.select(F.struct("*").alias("document"), text_column(search, f"base {spans}, spans {spans}", "text").alias("found"))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finds of the rules by kind, and all spans, for every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = personal_data(documents, learn(documents))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("document.doc_id", *map(count, KINDS), F.sha2(listed("found.base").cast("binary"), 256).alias("base_sha256"), listed("found.spans").alias("spans"))
