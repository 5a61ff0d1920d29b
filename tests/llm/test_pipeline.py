"""All stages over a small folder of made-up documents with null and repeated ids."""

import random
from itertools import product

import corpus_pipeline

GOOD, BAD = (["".join(letters) for letters in product(four, repeat=4)] for four in ("aern", "zxqk"))


def test_stages_keep_clean_documents_once(spark, tmp_path):
    rng = random.Random(6)
    write = lambda words, n=60: " ".join(rng.choice(words) for _ in range(n))
    texts = [write(BAD if i % 4 == 0 else GOOD) for i in range(400)]
    question = write(GOOD, 30)
    odd = {"copy": texts[1], "leak": f"{write(GOOD)} {question} {write(GOOD)}", "clean": write(GOOD)}
    docs = [(i, t, "en", "web", len(t)) for i, t in enumerate(texts)]
    docs += [(2, odd["copy"], "en", "web", 1), (None, odd["copy"], None, None, None), (None, odd["leak"], "en", "web", 1),
             (3, odd["leak"], "en", "web", 1), (None, odd["clean"], "en", "web", 1), (3, odd["clean"], "en", "web", 1)]
    tables = {"documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
              "labels": ([(i, int(i % 4 > 0), 0) for i in range(400)], "doc_id long, quality int, toxic int"),
              "benchmark": ([(1, question)], "item_id long, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    kept = corpus_pipeline.run(spark, str(tmp_path))
    texts_kept = [r["text"] for r in kept.collect()]
    wanted = {t for i, t in enumerate(texts) if i % 4} | {odd["clean"]}
    assert set(texts_kept) == wanted and len(texts_kept) == len(wanted)
    assert {"doc_id", "text", "lang", "source", "n_chars"} < set(kept.columns)
