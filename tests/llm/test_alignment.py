"""Tokenizer alignment against one worked out token by token, with the tokenizers' own libraries."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Row

from subcycle.llm.alignment import align_tokenizers, common_ends

ODD = ["<|endoftext|> in a text </s>", "a  b\n\n c\t d \n", " \n", " ", "ends with a space ", "日本語 text ▁ here", "naïve café 🙂🙂 x",
       "tabs\t\t and   spaces\r\n", "don't we'll 12345 !!!???", "x\x1c y\x85 z", "▁", "ﬁne ½ Å"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def by_hand(texts, files):
    """The expected columns of each text, from whole texts and plain loops over the bytes."""
    import sentencepiece
    import tokenizers

    a = tokenizers.Tokenizer.from_file(files[0])
    a.encode_special_tokens = True
    decoder = tokenizers.decoders.ByteLevel()
    b = sentencepiece.SentencePieceProcessor(model_file=files[1])
    shown = {i: c for i, c in enumerate(map(chr, range(256))) if 33 <= i < 127 or 161 <= i < 173 or 174 <= i}
    hidden = [i for i in range(256) if i not in shown]
    byte_of = {c: i for i, c in shown.items()} | {chr(256 + n): i for n, i in enumerate(hidden)}
    assert decoder.decode(["Ġa"]) == " a"

    out, links, holders = [], [], Counter()
    for text in texts:
        groups = []
        if text:
            whole = (" " + text).encode()
            ours = [(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
            theirs = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                      for i in b.encode(text)]
            if b"".join(t for _, t in ours) == whole == b"".join(t for _, t in theirs):
                ends = [dict(zip(np.cumsum([len(t) for _, t in side]).tolist(), range(len(side)))) for side in (ours, theirs)]
                start = (0, 0)
                for end in sorted(set(ends[0]) & set(ends[1])):
                    stop = ends[0][end] + 1, ends[1][end] + 1
                    groups.append(([i for i, _ in ours[start[0]:stop[0]]], [i for i, _ in theirs[start[1]:stop[1]]]))
                    start = stop
        mine = Counter((x, y) for xs, ys in groups for x in xs for y in ys)
        holders.update(mine.keys())
        links.append(mine)
        name = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups)
        out.append([sum(len(xs) for xs, _ in groups), sum(len(ys) for _, ys in groups), len(groups), sum(mine.values()), name])
    highest = defaultdict(int)
    for (x, _), n in holders.items():
        highest[x] = max(highest[x], n)
    return [(*row[:4], sum(n for (x, y), n in mine.items() if holders[x, y] == highest[x]), sum(n * holders[link] for link, n in mine.items()),
             hashlib.sha256(row[4].encode()).hexdigest() if row[4] else "", row[4]) for row, mine in zip(out, links)]


def test_alignment_is_the_one_worked_out_by_hand(spark, rows, files):
    texts = [r[1] for r in rows] + ODD
    docs = spark.createDataFrame([Row(doc_id=i, text=t, n_a="x") for i, t in enumerate(texts)]).repartition(3)
    found = {r[0]: tuple(r[1:]) for r in align_tokenizers(docs, "doc_id", "text", *files, keep_groups=True).collect()}
    assert [found[i] for i in range(len(texts))] == by_hand(texts, files)


def test_null_ids_keep_their_rows_and_no_texts_give_no_rows(spark, docs, nothing, files):
    found = align_tokenizers(docs, "doc_id", "text", *files)
    assert found.count() == docs.count() and found.where("doc_id is null").count() == 1
    assert align_tokenizers(nothing, "doc_id", "text", *files).count() == 0


@pytest.mark.parametrize("sizes", [(0, 5), (1, 1), (40, 3000), (3000, 40), (500, 700)])
def test_common_ends_are_those_in_both_lists(sizes):
    rng = np.random.default_rng(sum(sizes))
    a, b = (np.sort(rng.choice(4000, n, replace=False)) for n in sizes)
    ours, theirs = common_ends(a, b)
    both = np.intersect1d(a, b)
    assert a[ours].tolist() == b[theirs].tolist() == both.tolist()
