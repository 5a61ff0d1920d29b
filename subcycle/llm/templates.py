"""Finding benchmark questions in documents, even with other numbers, names or units."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .rows import numbered, without
from .words import window_hashes

UNITS = frozenset((
    "cent cents centimeter centimeters centimetre centimetres cm cup cups day days degree degrees dollar dollars euro "
    "euros feet foot ft g gallon gallons gram grams hour hours inch inches kg kilogram kilograms kilometer kilometers "
    "kilometre kilometres km l lb lbs liter liters litre litres m meter meters metre metres mile miles min minute "
    "minutes ml mm month months ounce ounces oz percent pound pounds second seconds week weeks yard yards year years").split())
NUMBERS = frozenset((
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion").split())
# Scripts written without spaces, of which each character is a word: Thai, Lao, Burmese, Khmer, kana, Chinese.
UNSPACED = ("\u0E01-\u0E3A\u0E40-\u0E4E\u0E81-\u0ECD\u0EDC-\u0EDF\u1000-\u103F\u1050-\u109F\u1780-\u17D3\u3005-\u3007\u3041-\u309F"
            "\u30A1-\u30FA\u30FC-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\U00020000-\U0003FFFD")
LETTERS = rf"[^\W\d_{UNSPACED}]+"
TOKEN = re.compile(rf"\d+(?:[.,]\d+)*|{LETTERS}(?:['’]{LETTERS})*|[{UNSPACED}]|[.!?:\n]")
# What a token can be, in the low bits of its code; the other bits are the hash of the lower-cased word. A number written
# as a word is marked as both number and unit.
BREAK, NUMBER, UNIT, CAPITAL = (np.uint64(1 << i) for i in range(4))
KINDS = np.uint64(15)
NUMBER_SLOT, NAME_SLOT, UNIT_SLOT = (np.uint64(xxhash.xxh64_intdigest(s)) for s in (b"<number>", b"<name>", b"<unit>"))
FILTER_BITS = 24


class _Codes(dict):
    """The packed codes of the tokens in each run of characters without a space, for the runs seen so far.

    It starts anew when it is full, and long runs are not remembered.
    """

    def __missing__(self, run: str) -> bytes:
        tokens = (run,) if run.isascii() and run.isalpha() else TOKEN.findall(run)
        codes = b"".join([_code_of(t).to_bytes(8, "little") for t in tokens])
        if len(self) >= 1 << 19:
            self.clear()
        if len(run) < 50:
            self[run] = codes
        return codes


def _code_of(token: str) -> int:
    if token in ".!?:\n":
        return int(BREAK)
    word = token.lower()
    kind = NUMBER if token[0].isdigit() else NUMBER | UNIT if word in NUMBERS else \
        (UNIT if word in UNITS else 0) | (CAPITAL if token[0].isupper() and not token.isupper() else 0)
    return xxhash.xxh64_intdigest(word.encode("utf-8", "replace")) & ~15 | int(kind)


_codes = _Codes()


def forget_runs() -> None:
    """Give back the memory of the runs seen. Python processes outlive their tasks, and other operators need it too."""
    _codes.clear()


class Words(NamedTuple):
    """A text's words: their hashes regardless of case, and which are numbers, units after a number, or names.

    Every capitalised word may be a name; `starts` marks those that begin a sentence or line and so may be none. Capitalised
    words in a row are one name, and so are number words one number, since another name or number may have more words or fewer.
    """

    plain: np.ndarray
    number: np.ndarray
    unit: np.ndarray
    name: np.ndarray
    starts: np.ndarray


def words_of(text: str | None) -> Words:
    runs = (text or "").replace("\n", " \n ").split(" ")
    codes = np.frombuffer(b"".join(map(_codes.__getitem__, runs)), np.uint64)
    breaks = codes & BREAK > 0
    starts = np.concatenate([[True], breaks[:-1]])[:len(codes)][~breaks]
    codes = codes[~breaks]
    number = codes & NUMBER > 0
    unit = (codes & UNIT > 0) & ~number & _after(number)
    name = (codes & CAPITAL > 0) & ~unit
    spoken = codes & (NUMBER | UNIT) == NUMBER | UNIT
    goes_on = (name & _after(name) | spoken & _after(spoken)) & ~starts
    if not goes_on.any():
        return Words(codes & ~KINDS, number, unit, name, name & starts)
    first = np.flatnonzero(~goes_on)
    alone = np.diff(first, append=len(codes)) == 1
    return Words(np.add.reduceat(codes & ~KINDS, first), number[first], unit[first], name[first], (name & starts)[first] & alone)


def _after(flags: np.ndarray) -> np.ndarray:
    """Which words follow one whose flag is set."""
    return np.concatenate([[False], flags[:-1]])[:len(flags)]


def template_windows(words: Words, length: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The hashes of all windows of a text's template, and which of them count: those in which half of the words
    or more are no placeholders.

    There are two templates. In the first, each capitalised word is a name; in the second, those that begin a
    sentence or line are plain words, as they are where the same sentence goes on from another.
    """
    out = []
    for name in (words.name, words.name & ~words.starts) if words.starts.any() else (words.name,):
        template = np.where(words.number, NUMBER_SLOT, np.where(words.unit, UNIT_SLOT, np.where(name, NAME_SLOT, words.plain)))
        slots = np.concatenate([[0], np.cumsum(words.number | words.unit | name)])
        hashes = window_hashes(template, length)
        out.append((hashes, (slots[length:] - slots[:-length])[:len(hashes)] * 2 <= length))
    return out


def _held(item: str, text: str, length: int) -> tuple[float, bool]:
    """The share of an item's windows that a text holds with consistent slots, and whether all values are equal.

    Windows are aligned by the distance between their places in both. On an alignment words fit if they are equal
    or fill the same kind of slot. Numbers and units may change each on its own. Names are consistent if each of the
    item always stands for the same one of the text, and distinct names for distinct ones; windows with a name that
    isn't, are not held. An item without a window that counts is held if the text has all its words in a row.
    """
    a, b = words_of(item), words_of(text)
    if not any(counts.any() for _, counts in template_windows(a, length)):
        return float(len(a.plain) > 0 and a.plain.tobytes() in b.plain.tobytes()), True
    count = len(a.plain) - length + 1
    shifts = []
    for ours, _ in template_windows(a, length):
        order = np.argsort(ours, kind="stable")
        for theirs, _ in template_windows(b, length):
            found = np.flatnonzero(np.isin(theirs, ours))
            low = np.searchsorted(ours[order], theirs[found])
            high = np.searchsorted(ours[order], theirs[found], "right")
            shifts += [j - order[lo:hi] for j, lo, hi in zip(found, low, high)]
    held, equal = np.zeros(count, bool), np.zeros(count, bool)
    distances, times = np.unique(np.concatenate([np.zeros(0, np.int64), *shifts]), return_counts=True)
    for shift in distances[np.argsort(-times, kind="stable")]:
        first, last = max(0, -shift), min(len(a.plain), len(b.plain) - shift)
        x, y = Words(*(c[first:last] for c in a)), Words(*(c[first + shift:last + shift] for c in b))
        same = x.plain == y.plain
        whole = _all_of(same | x.number & y.number | x.unit & y.unit | x.name & y.name, length)
        read = np.convolve(whole, np.ones(length, int)) > 0
        fits = whole & _all_of(~_clashing(x, y, read), length)
        held[first:first + len(fits)] |= fits
        equal[first:first + len(fits)] |= fits & _all_of(same, length)
        if equal.all():
            break
    return float(held.mean()), bool((held == equal).all())


def _all_of(flags: np.ndarray, length: int) -> np.ndarray:
    """For each window whether all its flags are set."""
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[length:] - total[:-length] == length


def _clashing(x: Words, y: Words, read: np.ndarray) -> np.ndarray:
    """Which names stand for another one, though one of the two is also read opposite a third."""
    names = read & x.name & y.name
    pairs = np.unique(np.stack([x.plain[names], y.plain[names]]), axis=1)
    shared = []
    for mine, side in zip((x.plain, y.plain), pairs):
        values, times = np.unique(side, return_counts=True)
        shared.append(np.isin(mine, values[times > 1]))
    return names & (x.plain != y.plain) & (shared[0] | shared[1])


def _filter_of(known: DataFrame) -> np.ndarray:
    """A bit for each value of a hash's first `FILTER_BITS` bits, set if a hash in `known` begins with it."""
    rows = known.groupBy(F.shiftrightunsigned("hash", 64 - FILTER_BITS + 6).alias("at")) \
        .agg(F.expr(f"bit_or(shiftleft(1L, cast(shiftrightunsigned(hash, {64 - FILTER_BITS}) & 63 as int)))").alias("bits")).collect()
    bits = np.zeros(1 << FILTER_BITS - 6, np.int64)
    bits[[r["at"] for r in rows]] = [r["bits"] for r in rows]
    return bits.view(np.uint64)


def _passing(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - FILTER_BITS)
    return hashes[bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1) > 0]


def find_benchmark_items(docs: DataFrame, id_col: str, text: str, items: DataFrame, item_id: str, item_text: str,
                         window: int = 8, least_share: float = 0.7) -> DataFrame:
    """`id_col, item_id, share, verbatim` for every document that holds a benchmark item.

    A document is a candidate if it has at least `least_share` of an item's template windows, found by joining
    the hashes. Only hashes that pass a bit table of the items' hashes are joined; its size is fixed. Each
    candidate is then held against the item's text: that share of its windows must have consistent slots.
    `verbatim` tells whether numbers, names and units are the item's own. Items that have no template window, being
    short or mostly placeholders, are found only as they are, by their first words and then by all. Null ids and
    texts without words match nothing; repeated rows are found once.
    """

    @F.pandas_udf("first_words int, hashes array<array<long>>")
    def item_windows(texts: pd.Series) -> pd.DataFrame:
        out = []
        for words in map(words_of, texts):
            readings = [np.where(counts, h.view(np.int64).astype(object), None) for h, counts in template_windows(words, window)]
            places, first = [[h for h in place if h is not None] for place in zip(*readings)], 0
            if not any(places):
                first = min(len(words.plain), window)
                places = [window_hashes(words.plain[:first], first).view(np.int64).tolist()] if first else []
            out.append((first, places))
        return pd.DataFrame(out, columns=["first_words", "hashes"])

    asked = items.select(F.col(item_id).alias("_item"), F.col(item_text).alias("_item_text")).dropna()
    read = docs.select(F.col(id_col).alias("_doc"), F.col(text).alias("_text")).dropna()
    version = ["_item", "_version"]  # an id may stand for several texts
    known = stored(asked.select("_item", F.xxhash64("_item_text").alias("_version"), item_windows("_item_text").alias("_w"))
                   .select(*version, "_w.first_words", F.posexplode("_w.hashes").alias("_place", "_hashes"))
                   .select(*version, "first_words", "_place", F.explode("_hashes").alias("hash")).distinct(), "templates")
    bits = _filter_of(known)
    lengths = [r[0] for r in known.where("first_words > 0").select("first_words").distinct().collect()]

    @F.pandas_udf("array<long>")
    def known_windows(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for words in map(words_of, texts):
                hashes = [h[counts] for h, counts in template_windows(words, window)]
                hashes += [window_hashes(words.plain, n) for n in lengths]
                out.append(np.unique(np.concatenate([_passing(h, bits) for h in hashes])).view(np.int64))
            yield pd.Series(out)
        forget_runs()

    sizes = known.groupBy(version).agg(F.count_distinct("_place").alias("_windows"))
    shared = read.select("_doc", F.explode(known_windows("_text")).alias("hash")).join(known, "hash") \
        .groupBy("_doc", *version).agg(F.count_distinct("_place").alias("_shared"))
    likely = stored(shared.join(sizes, version).where(F.col("_shared") >= least_share * F.col("_windows"))
                    .select("_doc", "_item").distinct(), "candidates")

    @F.pandas_udf("share double, verbatim boolean")
    def compare(item_texts: pd.Series, texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_held(i, t, window) for i, t in zip(item_texts, texts)], columns=["share", "verbatim"])

    found = read.join(likely, "_doc").join(asked, "_item").withColumn("_found", compare("_item_text", "_text"))
    return found.where(F.col("_found.share") >= least_share).groupBy(F.col("_doc").alias(id_col), F.col("_item").alias(item_id)) \
        .agg(F.max("_found.share").alias("share"), F.bool_or("_found.verbatim").alias("verbatim"))


def drop_contaminated(docs: DataFrame, text: str, items: DataFrame, item_id: str, item_text: str,
                      **options) -> DataFrame:
    """`docs` without the rows whose text holds a benchmark item, whatever their id; a null id is no exception."""
    rows = numbered(docs)
    texts = rows.select("row", F.col("doc")[text].alias("text"))
    return without(rows, find_benchmark_items(texts, "row", "text", items, item_id, item_text, **options).select("row").distinct())
