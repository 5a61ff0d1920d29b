"""Classifiers by held-out accuracy; leaks, mixing, sharding and digests by hand or by their laws."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from subcycle.llm import digest, mixing, quality, queries, sharding, templates, toxicity

from .conftest import sentence

LABELS = "doc_id long, label int"


def labelled(spark, spoil, count=600):
    """Made-up documents, a third of them spoilt and labelled 0, with the odd rows added."""
    rng = random.Random(8)
    rows = [(i, sentence(rng, 60), int(rng.random() > 0.33)) for i in range(count)]
    rows = [(i, t if y else spoil(t, rng), y) for i, t, y in rows]
    odd = [(None, "x y", 0), (count, None, 1), (count + 1, "", None), (0, rows[0][1], None)]
    docs = spark.createDataFrame([(i, t, "z") for i, t, _ in rows + odd], "doc_id long, text string, label string").repartition(3)
    return docs, spark.createDataFrame([(i, y) for i, _, y in rows[:400]] + [(None, 1), (count + 1, None)], LABELS), rows


def test_quality_is_learned_from_labels(spark):
    docs, labels, rows = labelled(spark, lambda t, rng: " ".join(w + rng.choice(["!!", "##"]) for w in t.split()))
    model = quality.fit_quality(docs, labels, "doc_id", "text", "label")
    scored = docs.select("doc_id", model.score("text").alias("score")).collect()
    assert len(scored) == docs.count() and all(0 <= r["score"] <= 1 for r in scored)
    score = {r["doc_id"]: r["score"] for r in scored}
    assert sum((score[i] > 0.5) == bool(y) for i, _, y in rows[400:]) > 190


def test_quality_without_labels_or_documents(spark, docs, nothing):
    none = spark.createDataFrame([], LABELS)
    model = quality.fit_quality(docs, none, "doc_id", "text", "label")
    assert {r[0] for r in docs.select(model.score("text")).collect()} == {0.5}
    assert nothing.select(quality.fit_quality(nothing, none, "doc_id", "text", "label").score("text")).count() == 0


def test_toxicity_is_learned_from_labels(spark):
    insult = lambda t, rng: t + rng.choice([" you IDIOT", " zzblah" + rng.choice("abc"), " zzblah what a moron"])
    docs, labels, rows = labelled(spark, insult)
    toxic = labels.withColumn("label", 1 - F.col("label"))
    scored = toxicity.score_toxicity(docs, toxic, "doc_id", "text", "label").collect()
    assert len(scored) == docs.count() and all(0 <= r["score"] <= 1 for r in scored)
    score = {r["doc_id"]: r["score"] for r in scored}
    assert sum((score[i] > 0.5) != bool(y) for i, _, y in rows[400:]) > 185


def test_toxicity_without_labels(spark, docs, nothing):
    none = spark.createDataFrame([], LABELS)
    assert {r["score"] for r in toxicity.score_toxicity(docs, none, "doc_id", "text", "label").collect()} == {0.5}
    assert toxicity.score_toxicity(nothing, none, "doc_id", "text", "label").count() == 0


def test_questions_are_found_with_other_numbers_names_and_units(spark):
    ask = "If {n} walks {a} km in {b} hours and then {n} rests, how far from the old river house is {m} in the evening?"
    items = [(1, ask.format(n="Tom", a=12, b=3, m="Tom")), (2, "too short"), (3, None), (None, "a b c d e f g h i j")]
    docs = [(10, "Before it. " + ask.format(n="Tom", a=12, b=3, m="Tom"), True), (11, ask.format(n="Ann", a=7, b=2, m="Ann") + " After.", False),
            (12, ask.format(n="Ann", a=7, b=2, m="Bob"), None), (13, "If somebody walks far and then rests, the evening is cold.", None),
            (14, None, None), (15, "", None), (None, ask.format(n="Tom", a=12, b=3, m="Tom"), None), (10, "Another text.", True)]
    table = spark.createDataFrame([(i, t, "x") for i, t, _ in docs], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame(items, "item long, question string")
    found = templates.find_benchmark_items(table, "doc_id", "text", bench, "item", "question").collect()
    assert {(r["doc_id"], r["item"]): r["verbatim"] for r in found} == {(10, 1): True, (11, 1): False}
    left = templates.drop_contaminated(table, "text", bench, "item", "question")
    # Both texts with id 10 are judged on their own, and so is the one without an id.
    assert sorted(r["doc_id"] for r in left.collect()) == [10, 12, 13, 14, 15] and left.columns == table.columns
    assert templates.find_benchmark_items(table.where("false"), "doc_id", "text", bench, "item", "question").count() == 0
    assert templates.find_benchmark_items(table, "doc_id", "text", bench.where("false"), "item", "question").count() == 0


def leaks(spark, pairs):
    """For each pair of a question and a text whether the text is found to hold it."""
    table = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(pairs)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, q) for i, (q, _) in enumerate(pairs)], "item long, question string")
    found = templates.find_benchmark_items(table, "doc_id", "text", bench, "item", "question").collect()
    pairs_found = {(r["doc_id"], r["item"]) for r in found}
    return [(i, i) in pairs_found for i in range(len(pairs))]


def test_questions_are_found_whose_sentences_begin_with_the_name(spark):
    # Made-up questions.
    ask = "{n} has 12 apples. {n} gives 3 apples to Ann. {n} then buys 5 more apples. How many apples does {n} have now?"
    lines = "We saw that the old Miller sold his grey horse to the young Baker before the long winter came"
    assert leaks(spark, [(ask.format(n="Tom"), ask.format(n="Sam")), (lines, lines.replace(" Miller", "\nMiller").replace(" Baker", "\nBaker")),
                         ("Then he went home. " * 2 + "So they ate all the bread", "and " + "then he went home, " * 2 + "so they ate all the bread")]) == [True] * 3


def test_names_and_numbers_may_have_other_numbers_of_words(spark):
    # Made-up questions.
    ask = "{a} has {n} apples. {a} gives 3 apples to {b}. How many apples does {a} have now, and does {b} like them?"
    tom = ask.format(a="Tom", b="Ann", n="twelve")
    assert leaks(spark, [(tom, ask.format(a="Mary Jane", b="Aunt Eve Baker", n="thirty five")), (tom, ask.format(a="Sam", b="Eve", n=7)),
                         (ask.format(a="Mary Jane", b="Aunt Eve", n="forty two"), tom)]) == [True] * 3


def test_numbers_may_coincide_and_a_clashing_name_costs_only_its_windows(spark):
    # Made-up questions.
    train = "If a train goes {} km in {} hours without a stop, how far does it go in a day?"
    fruit = "She buys {} apples and {} pears at the old market and eats them all"
    tale = "then Tom went home. " + " ".join(f"the {w} ran over the hill and was not seen" for w in ("dog", "cat", "cow", "fox")) + " until Tom came"
    assert leaks(spark, [(train.format(12, 3), train.format(5, 5)), (fruit.format(3, 3), fruit.format(4, 6)),
                         (tale, tale.replace("until Tom", "until Sam"))]) == [True] * 3


def test_items_without_template_windows_are_found_as_they_are(spark):
    # Made-up questions: short, in title case, a row of numbers, and in scripts without spaces.
    title, row = "The Old Man And The Grey Sea Of Northern Norway", "3 5 8 12 17 23 30 38 47 57"
    assert leaks(spark, [("What is the capital of France?", "He asked: what is the capital of France? Paris."), (title, f"I read {title} twice"),
                         (row, f"Go on: {row} and so on"), ("法国的首都是哪里？", "请问法国的首都是哪里？巴黎。"), ("เมืองหลวง", "ถามว่าเมืองหลวงคือ"),
                         (row, row.replace("12", "13")), ("What is the capital of Spain?", "What is the capital of Italy?")]) == [True] * 5 + [False] * 2


def plain_targets(sizes, weights, limit):
    """Share the total by weight; cut what exceeds the limit and share it again, until nothing does."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = dict.fromkeys(names, 0.0), set(names), float(sum(sizes.values()))
    while left > 1e-9 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / total
        left = 0.0
        for s in sorted(free, key=str):
            if target[s] >= limit * sizes[s]:
                left += target[s] - limit * sizes[s]
                target[s] = limit * sizes[s]
                free.discard(s)
    return target


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 1, "é": 5, "z": 3, None: 70}, {"a": 5}, {"a": 0, "b": 10}, {"a": 0}])
def test_targets_fill_up_to_the_limits(spark, sizes):
    totals = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(totals, "source", (1, 2, 3), 3).collect()}
    assert got == pytest.approx(plain_targets(sizes, (1, 2, 3), 3))


def test_mix_takes_whole_documents_near_the_targets(spark, docs, nothing):
    plain = spark.createDataFrame([(i, "w " * (1 + i % 9), "abc"[i % 3]) for i in range(900)], "doc_id long, text string, source string")
    taken = mixing.documents_taken(plain, "doc_id", "text", "source")
    for r in taken.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect():
        assert abs(r["taken"] - r["target"]) < 0.02 * r["target"]
    for table in (plain, docs):
        times = {r["doc_id"]: r["taken"] for r in mixing.documents_taken(table, "doc_id", "text", "source").where("size > 0").collect()}
        mixed = mixing.mix_documents(table, "doc_id", "text", "source")
        assert mixed.columns == table.columns
        size = {r["doc_id"]: len((r["text"] or "").split()) for r in table.collect()}
        seen = Counter(r["doc_id"] for r in mixed.where("doc_id is not null and doc_id != 5").collect())
        assert all(seen[i] * size[i] == n for i, n in times.items() if i not in (None, 5))
    assert mixing.mix_documents(nothing, "doc_id", "text", "source").count() == 0


def test_shards_share_the_slots_and_keep_most_when_one_goes():
    names = [f"s{i}" for i in range(10)]
    before = sharding.slot_owners(names, 1009)
    after = sharding.slot_owners(names[:-1], 1009)
    assert set(Counter(before).values()) == {100, 101}
    assert sum(x != y for x, y in zip(before, after)) < 0.3 * 1009
    for shards, slots in ((names, 1000), ([], 7), (["a", "a"], 7)):
        with pytest.raises(ValueError):
            sharding.slot_owners(shards, slots)


def test_every_row_gets_a_shard(spark, docs, rows, nothing):
    placed = sharding.place_on_shards(docs.withColumn("shard", F.lit("old")), "doc_id", ["a", "b", "c"], 101)
    assert placed.columns == [*docs.columns, "slot", "shard"] and placed.count() == len(rows)
    assert {r["shard"] for r in placed.collect()} == {"a", "b", "c"}
    assert placed.where("doc_id = 5").select("shard").distinct().count() == 1
    assert sharding.place_on_shards(nothing, "doc_id", ["a"], 101).count() == 0


def test_whole_documents_are_placed_and_those_without_an_id_spread(spark, tmp_path):
    table = spark.createDataFrame([(None, f"text {i}") for i in range(50)], "doc_id long, text string")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    placed = queries.document_shards(spark, str(tmp_path))
    assert placed.columns == ["doc_id", "text", "slot", "shard"] and placed.select("shard").distinct().count() > 10


def test_digests_stay_close_under_edits(docs):
    rng = random.Random(3)
    texts = [sentence(rng, 300) for _ in range(20)]
    for a, b in zip(texts, texts[1:]):
        edited = a[:-40] + b[:40]
        assert 1 > digest.likeness_of(digest.digest_of(a), digest.digest_of(edited)) > digest.likeness_of(*map(digest.digest_of, (a, b)))
    assert digest.digest_of(None) == digest.digest_of("")
    out = docs.select("doc_id", digest.text_digest(F.col("text")).alias("d")).withColumn("same", digest.digest_likeness(F.col("d"), F.col("d")))
    assert {r["same"] for r in out.collect()} == {1.0} and {len(r["d"]) for r in out.collect()} == {130}
