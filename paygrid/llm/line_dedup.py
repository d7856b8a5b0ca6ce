"""Line deduplication by a segment-partition edit join.

Two lines are linked if at most ``edits`` insertions, deletions or replacements
of characters turn one into the other. Each line is cut into edits + 1 segments,
one of which must then stand unchanged in any linked line that is as long or
longer, near the same place. Segments are looked up by length and place; lines
that meet are compared by a banded bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest as hashed

from paygrid.llm.components import components
from paygrid.llm.text import flat_rows, given_id, known_id, stored, text_column

EDITS = 2
MIN_CHARS = 30
GROUP = 256


def line_id(line: str) -> int:
    return hashed(line.encode()) - (1 << 63)


def lines_of(text: bytes | None) -> list[str]:
    """Lines with anything but white space, without the white space at their ends."""
    return [x for line in (text or b"").decode().split("\n") if (x := line.strip())]


def segments(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and size of the segments of a line; the last ones are the longer ones."""
    size, longer = divmod(length, edits + 1)
    made, at = [], 0
    for i in range(edits + 1):
        made.append((at, size + (i > edits - longer)))
        at += made[-1][1]
    return made


def probes(length: int, other: int, edits: int) -> Iterator[tuple[int, int, int]]:
    """Segment, start and size of the parts in a line of ``length`` that may equal a segment of a line of ``other`` characters.

    With i segments before it, a segment that is the first unchanged one has at
    least i edits on its left, so at most edits - i on its right; both bound
    how far it can have moved.
    """
    longer = length - other
    for i, (at, size) in enumerate(segments(other, edits)):
        low = max(0, at - i, at + longer - (edits - i))
        high = min(length - size, at + i, at + longer + (edits - i))
        for start in range(low, high + 1):
            yield i, start, size


@lru_cache(maxsize=1 << 14)
def lookups(length: int, edits: int, min_chars: int) -> list[tuple[int, int, int, int, bool]]:
    """Where lines of this length are cut for their keys: start, end, seed of the hash, segment, and whether the segment is the line's own."""
    found = []
    for other in range(max(min_chars, length - edits), length + 1):
        place = segments(other, edits)
        found += [(start, start + size, other * (edits + 1) + i, i, other == length and start == place[i][0]) for i, start, size in probes(length, other, edits)]
    return found


def line_keys(text: bytes | None, edits: int = EDITS, min_chars: int = MIN_CHARS) -> tuple[np.ndarray, ...]:
    """Lookup keys of a text's distinct lines: key, line, segment, and whether the segment is the line's own."""
    keys, names, parts, owns = [], [], [], []
    for line in set(lines_of(text)):
        places = lookups(len(line), edits, min_chars)
        content = line.encode()
        if len(content) == len(line):  # bytes are characters
            made = [hashed(content[a:b], seed) for a, b, seed, _, _ in places]
        else:
            made = [hashed(line[a:b].encode(), seed) for a, b, seed, _, _ in places]
        if len(set(made)) < len(made):  # the line repeats itself: its own segment stands for the others
            chosen = {k: p for k, p in sorted(zip(made, places, strict=True), key=lambda x: x[1][4])}
            made, places = list(chosen), list(chosen.values())
        keys += made
        names += [hashed(content)] * len(places)
        parts += [p[3] for p in places]
        owns += [p[4] for p in places]
    signed = lambda values: (np.array(values, np.uint64) ^ np.uint64(1 << 63)).view(np.int64)
    return signed(keys), signed(names), np.array(parts, np.int8), np.array(owns, bool)


def shared(a: str, b: str) -> int:
    """Length of the common beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def near(a: str, b: str, edits: int) -> bool:
    """Whether the edit distance of a and b, b being no shorter, is at most ``edits``.

    Only a band of 2 * edits + 1 cells around the diagonal is kept, as the bits
    of two integers: where the distance rises and where it falls from one row
    to the next.
    """
    start = shared(a, b)
    a, b = a[start:], b[start:]
    end = shared(a[::-1], b[::-1])
    a, b = a[: len(a) - end], b[: len(b) - end]
    rows, slack = len(a), edits - (len(b) - len(a))
    if slack < 0 or rows <= edits:
        return slack >= 0 and (not rows or _small(a, b) <= edits)
    width = 2 * edits + 1
    full, last = (1 << width) - 1, 1 << (width - 1)
    rise, fall, score = full ^ ((1 << edits) - 1), 0, edits
    for j, c in enumerate(b):
        first = j - edits
        same = sum(1 << p for p in range(max(0, -first), min(width, rows - first)) if a[first + p] == c)
        level = ((((same & rise) + rise) ^ rise) | same | fall) & full
        right, left = (fall | ~(level | rise)) & full, level & rise
        if j < rows - edits:
            score += not level & last
            if score > 2 * edits + (len(b) - rows):
                return False
        else:
            cell = 1 << (rows - 1 - first)
            score += bool(right & cell) - bool(left & cell)
        rise, fall = (left | ~((level >> 1) | right)) & full, (level >> 1) & right
    return score <= edits


def _small(a: str, b: str) -> int:
    row = list(range(len(a) + 1))
    for j, c in enumerate(b, 1):
        before, row[0] = row[0], j
        for i, d in enumerate(a, 1):
            before, row[i] = row[i], min(row[i] + 1, row[i - 1] + 1, before + (c != d))
    return row[-1]


def first_shared(a: str, b: str, edits: int) -> int:
    """The first segment of a that stands in b at a place where it is looked up."""
    place = segments(len(a), edits)
    return next(i for i, start, size in probes(len(b), len(a), edits) if a[place[i][0] : place[i][0] + size] == b[start : start + size])


def compare(members: list[dict], same: bool, edits: int) -> list[dict]:
    """Links among lines that share one key: for each linked line, how many, and a linked line that stands for its group.

    ``members`` have line, own, half and text. If not ``same``, only lines of
    different halves are compared. A pair that shares several keys counts at
    the one of the first segment. The shorter line, or of equals the one with
    the smaller id, is the one whose segment it must be.
    """
    members = sorted(members, key=lambda m: (len(m["text"]), m["line"]))
    links, root = [0] * len(members), list(range(len(members)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i, a in enumerate(members):
        if not a["own"]:
            continue
        for j in range(i + 1, len(members)):
            b = members[j]
            if (same or a["half"] != b["half"]) and near(a["text"], b["text"], edits) and first_shared(a["text"], b["text"], edits) == a["segment"]:
                links[i] += 1
                links[j] += 1
                root[top(j)] = top(i)
    return [{"line": m["line"], "links": n, "to": members[top(i)]["line"]} for i, (m, n) in enumerate(zip(members, links, strict=True)) if n]


def near_lines(documents: DataFrame, edits: int = EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Links among distinct lines: line, links (the number of other lines within ``edits``) and class.

    Only lines that have a link are returned. Groups of lines with a common
    segment are compared in parts of bounded size, which count links and name
    one linked line each, so no list of all pairs arises.
    """
    texts = documents.select(F.lit(0).alias("nothing"), "text")
    every = Window.partitionBy("key").orderBy("line").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    keys = stored(flat_rows(texts, lambda t: line_keys(t, edits, min_chars), "key long, line long, segment byte, own boolean").drop("nothing")
                  .withColumn("several", F.first("line").over(every) != F.last("line").over(every)).filter("several")
                  .groupBy("key", "line", "segment", "own").agg(F.lit(0)).select("key", "line", "segment", "own"), "line-keys")
    lines = text_column(lambda t: ([{"line": line_id(x), "text": x} for x in set(lines_of(t)) if len(x) >= min_chars],), "l array<struct<line:bigint,text:string>>", "text")
    wanted = texts.select(lines.alias("l")).select(F.inline("l.l")).join(keys.select("line").distinct(), "line", "left_semi").dropDuplicates(["line"])

    parts = F.ceil(F.count("*").over(Window.partitionBy("key")) / GROUP).cast("int")
    half = F.pmod(F.xxhash64("line"), "parts").cast("int")
    cells = (keys.withColumn("parts", parts).withColumn("half", half).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("key", F.least("half", "other").alias("low"), F.greatest("half", "other").alias("high"), "line", "segment", "own", "half"))
    groups = cells.join(wanted, "line").groupBy("key", "low", "high").agg(F.collect_list(F.struct("line", "segment", "own", "half", "text")).alias("members"))
    check = text_column(lambda members, same: (compare(members, same, edits),), "found array<struct<line:bigint,links:bigint,to:bigint>>", "members", F.col("low") == F.col("high"))
    links = stored(groups.select(check.alias("c")).select(F.inline("c.found")), "line-links")
    classes = components(links.select(F.col("line").alias("a"), F.col("to").alias("b")))
    return links.groupBy("line").agg(F.sum("links").alias("links")).join(classes.select(F.col("id").alias("line"), F.col("component").alias("class")), "line")


def duplicate_lines(documents: DataFrame, edits: int = EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per doc_id: n_lines, n_links, ``duplicates`` (places of lines that have an equal or linked line before them) and ``first_ids``.

    Lines of fewer than ``min_chars`` characters are linked to equal ones only.
    Of each class of linked lines, the one in the smallest doc_id is the
    first; ``first_ids`` are the documents that hold the first lines of this
    document's duplicates. Blank lines and null texts have no part in it. Rows
    that share an id count as one document.
    """
    places = flat_rows(documents.select(known_id(), "text"), _places, "line long, at int")
    known = places.join(near_lines(documents, edits, min_chars), "line", "left").select("id", "at", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("class", "line").alias("class"))
    known = stored(known, "lines")
    first = stored(known.groupBy("class").agg(F.min(F.struct("id", "at")).alias("first")), "first-lines")  # a table of its own, so that Spark can split the join's hot classes
    later = F.struct("id", "at") != F.col("first")
    found = known.join(first, "class").groupBy("id").agg(
        F.count("*").alias("n_lines"), F.sum("links").alias("n_links"), F.array_sort(F.collect_set(F.when(later, F.col("at")))).alias("duplicates"),
        F.array_sort(F.collect_set(F.when(later, F.col("first.id")))).alias("first_ids"))
    return documents.select(known_id()).distinct().join(found, "id", "left").select(
        given_id(), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_lines", "n_links")], *[F.coalesce(c, F.array()).alias(c) for c in ("duplicates", "first_ids")])


def _places(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    lines = lines_of(text)
    return np.fromiter(map(line_id, lines), np.int64, len(lines)), np.arange(len(lines), dtype=np.int32)


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document that repeat earlier lines, exactly or within a few edits."""
    return duplicate_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
