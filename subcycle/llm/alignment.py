"""Which tokens of one tokenizer stand for which of another, from the places where tokens of both end.

Both tokenizers cut the same bytes. Where a token of each ends, a group of tokens ends; all tokens of a group are
linked with one another. The corpus then tells how usual each link is: in how many documents it occurs.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored

# How a byte-level vocabulary cuts texts before it merges bytes.
PRETOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A text from one space that follows a visible character to the next. No token of either kind reaches over such a place.
UNIT = re.compile(r" \s*(?:\S+|\Z)(?:[^\S ]\s*(?:\S+|\Z))*")
UNITS_KEPT = 1 << 19
PART_CHARACTERS = 5_000_000
STRIDE = 16


class ByteLevel:
    """A byte-level BPE read from a tokenizer file in JSON. `sizes` holds each token's number of bytes.

    Special tokens have no meaning here: their names in a text are plain text.
    """

    def __init__(self, file: bytes):
        import tiktoken

        read = json.loads(file)
        vocabulary = read["model"]["vocab"]
        special = {t["content"] for t in read.get("added_tokens", ())}
        printed = [*range(33, 127), *range(161, 173), *range(174, 256)]  # these bytes stand for themselves
        byte_of = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printed)}
        self.tokens = {i: bytes(map(byte_of.__getitem__, t)) for t, i in vocabulary.items() if t not in special}
        for i, merge in enumerate(read["model"]["merges"]):
            if vocabulary["".join(merge.split(" ") if isinstance(merge, str) else merge)] != 256 + i:
                raise ValueError("the tokens are not numbered in the order of their merges")
        self.encoding = tiktoken.Encoding("file", pat_str=PRETOKENS, mergeable_ranks={t: i for i, t in self.tokens.items()},
                                          special_tokens={})
        self.count = max(vocabulary.values()) + 1

    def encode(self, units: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(u) for u in units]


class Pieces:
    """A sentencepiece model that puts a space before each text."""

    def __init__(self, file: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=file)
        self.count = self.model.get_piece_size()
        names = [self.model.id_to_piece(i) for i in range(self.count)]
        if any(re.search("[^▁]▁", name) for name in names):
            raise ValueError("a piece goes on after a space")
        self.tokens = {i: bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                       for i, name in enumerate(names)}
        self.space = self.model.piece_to_id("▁")

    def encode(self, units: list[str]) -> list[list[int]]:
        """The pieces of texts that begin with a space, which the model would add."""
        return [ids if unit != " " else [self.space] for unit, ids in zip(units, self.model.encode([u[1:] for u in units], num_threads=1))]


class Pair:
    """Both tokenizers, with the tokens of the units seen lately."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.sides = ByteLevel(byte_level), Pieces(pieces)
        self.sizes = [np.array([len(side.tokens.get(i, b"")) for i in range(side.count)]) for side in self.sides]
        a, b = (side.count for side in self.sides)
        # Each token's number with what may follow it: one more of its side, the other side, or the next group.
        self.names = [f"{i}{mark}" for mark, n in ((",", a), ("|", a), (",", b), (";", b)) for i in range(n)]
        self.seen: dict[str, tuple[bytes, bytes]] = {}

    def tokens_of(self, units: list[str]) -> list[tuple[bytes, bytes]]:
        """Packed tokens of both sides for each unit; both are empty if a side's tokens don't give the unit's bytes."""
        fresh = [u for u in set(units) if u not in self.seen]
        if len(self.seen) + len(fresh) > UNITS_KEPT:
            self.seen.clear()
            fresh = list(set(units))
        text = "".join(fresh).encode("utf-8", "replace")
        packed, whole = [], True
        for side in self.sides:
            ids = side.encode(fresh)
            flat = np.fromiter(chain.from_iterable(ids), np.int32)
            whole &= b"".join(map(side.tokens.__getitem__, flat.tolist())) == text
            stops = [4 * stop for stop in accumulate(map(len, ids))]
            data = flat.tobytes()
            packed.append([data[i:j] for i, j in zip([0, *stops], stops)])
        found = list(zip(*packed))
        if not whole:
            found = [ids if self._gives(unit, ids) else (b"", b"") for unit, ids in zip(fresh, found)]
        self.seen.update(zip(fresh, found))
        return [self.seen[u] for u in units]

    def _gives(self, unit: str, packed: tuple[bytes, bytes]) -> bool:
        return all(b"".join(map(side.tokens.__getitem__, np.frombuffer(ids, np.int32).tolist())) == unit.encode("utf-8", "replace")
                   for side, ids in zip(self.sides, packed))


@lru_cache(maxsize=1)
def tokenizer_pair(byte_level: bytes, pieces: bytes) -> Pair:
    return Pair(byte_level, pieces)


def places_of(keys: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each of the rising `keys` the first place in the rising `ends` that is not below it.

    Every sixteenth key is placed first. From its place the keys after it gallop on, in steps that double until they
    pass the key, and halve the last step. All keys take each step at once. No key may be above the last end.
    """
    low = np.zeros(len(keys), np.int64) if len(keys) <= STRIDE else \
        np.repeat(places_of(keys[::STRIDE], ends), STRIDE)[:len(keys)]
    high, step, last = low.copy(), 1, len(ends) - 1
    behind = np.flatnonzero(ends[high] < keys)
    while len(behind):
        low[behind] = high[behind] + 1
        high[behind] = np.minimum(high[behind] + step, last)
        behind = behind[ends[high[behind]] < keys[behind]]
        step *= 2
    between = np.flatnonzero(low < high)
    while len(between):
        middle = (low[between] + high[between]) // 2
        below = ends[middle] < keys[between]
        low[between] = np.where(below, middle + 1, low[between])
        high[between] = np.where(below, high[between], middle)
        between = between[low[between] < high[between]]
    return low


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in two rising lists of the ends that are in both; the shorter list is looked up in the longer."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    keys = a[:np.searchsorted(a, b[-1], "right")]
    places = places_of(keys, b)
    found = np.flatnonzero(b[places] == keys)
    return found, places[found]


def _spread(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of `sizes` numbers that start with `first`, one after another."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(first - before, sizes)


def _pack(numbers: np.ndarray) -> bytes:
    """Small numbers as text that compresses well: the low bytes of all, then the next ones."""
    return np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<u4").reshape(-1).astype(np.int64)


def align(texts: list[str | None], pair: Pair, keep_groups: bool) -> tuple[dict[str, list], np.ndarray, np.ndarray]:
    """The columns that describe each text's groups and links, the links between them all, and how many texts hold each."""
    units = [UNIT.findall(" " + t) if t else [] for t in texts]
    found = iter(pair.tokens_of([u for of_text in units for u in of_text]))
    tokens = [list(islice(found, len(of_text))) for of_text in units]
    tokens = [[] if (b"", b"") in of_text else of_text for of_text in tokens]
    ids = [np.frombuffer(b"".join([unit[side] for of_text in tokens for unit in of_text]), np.int32).astype(np.int64) for side in (0, 1)]
    counts = np.array([[sum([len(unit[side]) for unit in of_text]) // 4 for of_text in tokens] for side in (0, 1)]).reshape(2, -1)

    ends = [np.cumsum(size[i]) for size, i in zip(pair.sizes, ids)]
    last = common_ends(*ends)  # a text's last tokens end together, so groups end with texts
    sizes = [np.diff(side, prepend=-1) for side in last]
    first = [side - size + 1 for side, size in zip(last, sizes)]
    starts = np.concatenate([[0], np.cumsum(counts[0])])
    groups = np.searchsorted(last[0], starts, "left")  # the groups before each text
    links = sizes[0] * sizes[1]
    n_links = np.diff(np.concatenate([[0], np.cumsum(links)])[groups])

    names = _names(ids, sizes, last, pair)
    at = np.concatenate([[0], np.cumsum(counts.sum(axis=0))])
    described = ["".join(map(pair.names.__getitem__, names[i:j].tolist()))[:-1] for i, j in zip(at, at[1:])]

    partners = np.repeat(sizes[1], sizes[0])  # for each token of the first side
    keys = np.repeat(ids[0], partners) * pair.sides[1].count + ids[1][_spread(np.repeat(first[1], sizes[0]), partners)]
    span = pair.sides[0].count * pair.sides[1].count
    held, times = np.unique(np.repeat(np.arange(len(texts)), n_links) * span + keys, return_counts=True)
    known, place, texts_with = np.unique(held % span, return_inverse=True, return_counts=True)
    cut = np.searchsorted(held, np.arange(len(texts) + 1) * span)
    return {
        "n_a": counts[0], "n_b": counts[1], "n_groups": np.diff(groups), "n_links": n_links,
        "groups": described if keep_groups else [None] * len(texts),
        "groups_sha256": [hashlib.sha256(d.encode()).hexdigest() if d else "" for d in described],
        "_links": [_pack(np.diff(place[i:j], prepend=0)) for i, j in zip(cut, cut[1:])],
        "_times": [_pack(times[i:j]) for i, j in zip(cut, cut[1:])],
    }, known, texts_with


def _names(ids: list[np.ndarray], sizes: list[np.ndarray], last: tuple[np.ndarray, np.ndarray], pair: Pair) -> np.ndarray:
    """The tokens of both sides, group by group, as places in the pair's list of names."""
    out = np.zeros(len(ids[0]) + len(ids[1]), np.int64)
    before = (np.cumsum(sizes[1]) - sizes[1], np.cumsum(sizes[0]))  # tokens of the other side before a group's own
    offset = 0
    for side in (0, 1):
        ends = np.zeros(len(ids[side]), np.int64)
        ends[last[side]] = pair.sides[side].count
        out[np.arange(len(ids[side])) + np.repeat(before[side], sizes[side])] = ids[side] + ends + offset
        offset += 2 * pair.sides[side].count
    return out


def align_tokenizers(docs: DataFrame, id_col: str, text: str, byte_level: str, pieces: str, keep_groups: bool = False) -> DataFrame:
    """How two tokenizers cut each text, and how usual the links between their tokens are in all of them.

    `byte_level` and `pieces` are the paths of a byte-level BPE in JSON (side a) and of a sentencepiece model (side b), which
    the driver reads. Both cut the text with one space before it. Returned for every row are `id_col`, the numbers of tokens
    `n_a` and `n_b`, of groups and of links (all pairs of a group), and the SHA-256 of the groups as text, in the form
    `a1,a2|b1;a3|b2,b3`; with `keep_groups` that text, too. `count_sum` adds up for each link in how many rows its two
    tokens are linked, and `n_best` counts the links than which the token of side a has none in more rows.
    Null and empty texts, and those whose bytes the tokens don't give back, have no tokens, and then only zeros and an
    empty text. Ids may be null or repeated, as rows are judged one by one.

    Texts are aligned in parts of bounded length. Each part sends every link once, with the number of its texts that hold it,
    and gets back the totals, so neither hot links nor the number of links set a limit.
    """
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast(tuple(open(path, "rb").read() for path in (byte_level, pieces)))
    source = docs.select(F.col(id_col).alias("_id"), F.col(text).cast("string").alias("_text"))
    id_field = source.schema["_id"]
    numbers = ["n_a", "n_b", "n_groups", "n_links"]
    schema = (f"_part long, _id {id_field.dataType.simpleString()}, {', '.join(f'{n} long' for n in numbers)}, groups string, "
              "groups_sha256 string, _links binary, _times binary, _known array<long>, _texts array<long>")

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, part = tokenizer_pair(*files.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch.column("_text").to_pylist()
            filled = np.cumsum([len(t or "") for t in texts]) // PART_CHARACTERS
            cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1), len(texts)]
            for i, j in zip(cuts, cuts[1:]):
                columns, known, texts_with = align(texts[i:j], pair, keep_groups)
                part += 1
                rows = pa.table({"_part": pa.array([part] * (j - i), pa.int64()), "_id": batch.column("_id")[i:j],
                                 **{k: pa.array(v, pa.int64() if k in numbers else pa.binary() if k in ("_links", "_times") else pa.string())
                                    for k, v in columns.items()},
                                 "_known": pa.nulls(j - i, pa.list_(pa.int64())), "_texts": pa.nulls(j - i, pa.list_(pa.int64()))})
                yield from rows.to_batches()
                total = {"_part": pa.array([part], pa.int64()), "_known": pa.array([known], pa.list_(pa.int64())),
                         "_texts": pa.array([texts_with], pa.list_(pa.int64()))}
                yield pa.RecordBatch.from_arrays([total.get(f.name, pa.nulls(1, f.type)) for f in rows.schema], schema=rows.schema)

    parts = stored(source.mapInArrow(aligned, schema), "aligned")
    links = parts.where("_known is not null").select("_part", F.posexplode(F.arrays_zip("_known", "_texts")).alias("_place", "_link")) \
        .select("_part", "_place", F.col("_link._known").alias("_key"), F.col("_link._texts").alias("_texts"))
    counts = stored(links.groupBy("_key").agg(F.sum("_texts").alias("_count")), "link-counts")
    token = F.floor(F.col("_key") / tokenizer_pair(*files.value).sides[1].count).alias("_token")
    highest = counts.groupBy(token).agg(F.max("_count").alias("_highest"))
    counts = counts.select("*", token).join(highest, "_token").select("_key", "_count", (F.col("_count") == F.col("_highest")).alias("_best"))
    totals = links.select(F.col("_part").alias("_of"), "_place", "_key").join(counts, "_key").select("_of", "_place", "_count", "_best")

    out = f"_id {id_field.dataType.simpleString()}, {', '.join(f'{n} long' for n in numbers)}, n_best long, count_sum long, groups_sha256 string, groups string"

    def judged(rows: pa.Table, known: pa.Table) -> pa.Table:
        count, best = np.zeros((2, len(known)), np.int64)
        count[known["_place"]] = known["_count"]
        best[known["_place"]] = known["_best"].to_numpy().astype(np.int64)
        sums = []
        for packed, often in zip(rows["_links"].to_pylist(), rows["_times"].to_pylist()):
            place, times = np.cumsum(_unpack(packed)), _unpack(often)
            sums.append((int((best[place] * times).sum()), int((count[place] * times).sum())))
        n_best, count_sum = zip(*sums) if sums else ((), ())
        made = {"n_best": pa.array(n_best, pa.int64()), "count_sum": pa.array(count_sum, pa.int64())}
        names = ["_id", *numbers, "n_best", "count_sum", "groups_sha256", "groups"]
        return pa.table({n: made[n] if n in made else rows[n] for n in names})

    found = parts.where("_known is null").drop("_known", "_texts").groupBy("_part") \
        .cogroup(totals.groupBy("_of")).applyInArrow(judged, out).withColumnRenamed("_id", id_col)
    return found if keep_groups else found.drop("groups")
