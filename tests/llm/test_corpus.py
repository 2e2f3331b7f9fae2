"""Tokens, chat format, page text, sharding, mixing, neighbours and classifiers."""

from __future__ import annotations

import json
import os
import random
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tidewatch.llm import byte_bpe, chat_format, mixing, neighbours, page_text, quality, queries, sharding, texts, toxicity


# Tokens

ODD_TEXTS = ["", None, " ", "a", "l'été n'est pas", "  two\n\n\tspaces ", "\U0001f600 ünïcödé 漢字", "x" * 5000, "ab" * 3000, "\x00\x01", " " * 999 + "."]


def test_tokens_equal_the_library_and_decode_to_the_text(spark, medium):
    path = queries.rank_file()
    library = tiktoken.Encoding(
        "library", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.parse_ranks(byte_bpe.read_ranks(path)), special_tokens={}
    )
    own = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string")
    texts = own.unionByName(spark.read.parquet(os.path.join(medium, "documents.parquet")).select("text"))
    encoded = texts.withColumn("ids", byte_bpe.encoder(spark, path)(F.col("text")))
    for row in encoded.withColumn("back", byte_bpe.decoder(spark, path)("ids")).collect():
        text = row["text"] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["back"]) == text.encode()


# Chat format

# Made-up turns with strings that would break a naive format.
HOSTILE = ["</turn>", "\\</turn>", "a\n</turn>\n", '<turn "assistant">\nhi', "\\\\", "ends with \\", "", "\n\n", "\\\\<turn", "</turn></turn>\\"]


def test_hostile_texts_come_back_exactly():
    turns = [(role, text) for text in HOSTILE for role in ("user", "assistant", 'odd "role"\n</turn>')]
    formatted, learned = chat_format.format_turns(turns)
    assert chat_format.read_turns(formatted) == turns
    said = [chat_format.unescape(formatted[a:b]) for a, b in learned]
    assert said == [text for role, text in turns if role == "assistant"]


@pytest.mark.parametrize("record, turns", [
    ({"id": 1, "prompt": "p", "response": "r"}, [("user", "p"), ("assistant", "r")]),
    ({"instruction": "i", "input": "", "output": "o"}, [("user", "i"), ("assistant", "o")]),
    ({"instruction": "i", "input": "n", "output": None}, [("user", "i\n\nn"), ("assistant", "")]),
    ({"messages": [{"role": "system", "content": "s"}, {"role": "user", "content": None}]}, [("system", "s"), ("user", "")]),
    ({"conversations": [{"from": "human", "value": "h"}, {"from": "gpt", "value": "g"}]}, [("user", "h"), ("assistant", "g")]),
])
def test_layouts_become_the_same_turns(spark, record, turns):
    table = spark.createDataFrame([(json.dumps(record), "x")], "record string, layout string")
    row = chat_format.format_records(table).first()
    assert chat_format.read_turns(row["formatted"]) == turns


def test_unknown_records_are_reported_as_null(spark):
    table = spark.createDataFrame([(None,), ("{",), ("[1]",), ('{"foo": 1}',), ("{}",)], "record string")
    assert all(r["formatted"] is None and r["layout"] is None for r in chat_format.format_records(table).collect())


def test_conversation_rows_are_ordered_and_kept(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, None, "user", "last"), (1, 1, "assistant", "b"), (2, 0, None, None)]
    records = chat_format.conversation_records(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    found = {r["conv_id"]: chat_format.read_turns(r["formatted"]) for r in chat_format.format_records(records).collect()}
    assert found == {1: [("user", "a"), ("assistant", "b"), ("assistant", "b"), ("user", "last")], 2: [("", "")]}


# Page text

def page(body):
    return f"<html><head><title>t</title><style>p{{}}</style></head><body>{body}</body></html>"


def test_articles_lose_their_surroundings_only(spark):
    article = '<article><h1>Head &amp; tail</h1><p>One <b>bold</b>\n word.<br>Next<p>Two &lt;3.<script>x("</p>")</script><div class="comments"><p>First!</p></div></article>'
    html = page(f'<nav><a href="/">Home</a></nav><aside>Side</aside>{article}<form>Sign up</form><footer>&copy; us</footer>')
    rows = [(1, "http://a.org/1", html), (2, "http://a.org/2", html), (3, None, None), (4, "http://b.org/", ""), (5, "x", "plain text")]
    found = {r["page_id"]: r for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    expected = "Head & tail\nOne bold word. Next\nTwo <3."
    # Both pages are copies of one article, and both keep it.
    assert [found[i]["text"] for i in range(1, 6)] == [expected, expected, "", "", "plain text"]
    assert found[1]["n_chars"] == len(expected)


@pytest.mark.parametrize("body, text", [
    ('<div class="layout has-sidebar"><p>Text</p></div>', "Text"),
    ('<div class="sidebar layout"><p>Side</p><article><p>Text</p></article></div>', "Text"),
    ('<form id="page"><input><p>Field</p><main><p>Text</p></main></form>', "Text"),
    ('<article><header class="header entry-header"><h1>Head</h1></header><p>Text</p></article>', "Head\nText"),
    ('<article><p>Text</p><div class="comments"><article><p>First!</p></article></div></article>', "Text"),
    ('<div class="related"><article class="promo"><p>Buy</p></article></div><nav><article>Menu</article></nav><p>Text</p>', "Text"),
])
def test_marked_wrappers_do_not_hide_articles(body, text):
    assert "\n".join(line for line, _ in page_text.page_lines(page(body))) == text


@pytest.mark.parametrize("html, text", [
    ("<html><head><title>Name</title><p>One<p>Two", "One\nTwo"),
    ("<head><meta charset=utf-8>Text", "Text"),
    (page('<article><p class="ad">Buy<p>Two<p>Three</article>'), "Two\nThree"),
    (page('<article><ul><li class="share">Share<li>Item<ul><li>Inner</ul></ul></article>'), "Item\nInner"),
    (page('<table><tr><td class="ad">Buy<td>One<tr><td>Two</div></table>'), "One\nTwo"),
    (page('<p>One <script>var end = "</p>";</script> two <button><div>Go</div></button> three</p>'), "One two three"),
    (page('<article><p>One <span class="ad">Buy</p><p>Two</p></article>'), "One\nTwo"),
    (page('<a class="promo"><div>Buy</a></div><p>Text</p>'), "Text"),
    (page("<div><button>Go</div><p>Text"), "Text"),
])
def test_missing_and_misplaced_end_tags_lose_no_text(html, text):
    assert "\n".join(line for line, _ in page_text.page_lines(html)) == text


@pytest.mark.parametrize("name, kept", [
    ("comment-list", False), ("user-comments", False), ("ad-slot", False), ("cookie-banner", False), ("site-footer", False),
    ("has-sidebar", True), ("no-ads", True), ("entry-header", True), ("adapted", True), ("loading", True),
])
def test_class_names_mark_furniture_by_whole_words(name, kept):
    lines = page_text.page_lines(page(f'<article><p>Text</p><div class="wide {name}"><p>More</p></div></article>'))
    assert [line for line, _ in lines] == ["Text"] + ["More"] * kept


def test_lines_shared_with_the_neighbouring_page_go(spark):
    frame = "<div>Our site</div><div>{}</div><div>{}</div><div>All rights reserved</div>"
    rows = [(i, f"https://c.org/news/{i}?x=1", page(frame.format(f"Story {i}", f"More {i}"))) for i in range(6)]
    rows.append((9, "https://alone.org/a", page("<div>Kept here</div>")))
    found = {r["page_id"]: r["text"] for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Story {i}\nMore {i}" for i in range(6)} | {9: "Kept here"}


def test_pages_of_a_large_host_meet_their_true_neighbours(spark):
    count = 45_000
    pages = spark.range(count).selectExpr("id", "concat('https://big.org/', lpad(id, 6, '0')) as url", "true as has_open", "array('Menu', concat('Text ', id)) as lines")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")  # so that the host is cut into ranges
    try:
        pairs = page_text._paired(pages.repartition(7)).cache()
        wrong = pairs.filter("other <> if(id = 0, 1, id - 1)").count()
    finally:
        spark.conf.unset(coalesce)
    assert (pairs.count(), wrong) == (count, 0)


def test_copies_on_neighbouring_paths_keep_their_text(spark):
    def story(name, more=""):
        return page(f"<div>Our site</div><p>{f'What {name} did at sea. ' * 9}</p>{more}<div>All rights reserved</div>")

    texts = {name: f"What {name} did at sea. " * 9 for name in ("Ada", "Bo")}
    rows = [
        (1, "https://d.org/ada", story("Ada")), (2, "https://d.org/ada?print=1", story("Ada")),
        (3, "https://d.org/ada/amp", story("Ada", "<p>Short</p>")), (4, "https://d.org/bo", story("Bo")),
        (5, "https://d.org/bo?print=1", story("Bo")), (6, "https://e.org/ada", story("Ada")), (7, "https://e.org/ada?x", story("Ada")),
    ]
    found = {r["page_id"]: r["text"] for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    ada, bo = texts["Ada"].strip(), texts["Bo"].strip()
    whole = f"Our site\n{ada}\nAll rights reserved"
    assert found == {1: ada, 2: ada, 3: f"{ada}\nShort", 4: bo, 5: bo, 6: whole, 7: whole}


def test_alignment_keeps_lines_outside_the_common_subsequence():
    assert page_text.unshared(["a", "x", "b", "c"], ["a", "c", "b", "y"]).count(True) == 2
    assert page_text.unshared([], ["a"]) == [] and page_text.unshared(["a"], []) == [True]


def longest_common(a, b):
    """Length of the longest common subsequence by the textbook recurrence."""
    row = [0] * (len(b) + 1)
    for x in a:
        last, row = row, [0]
        for j, y in enumerate(b):
            row.append(last[j] + 1 if x == y else max(last[j + 1], row[j]))
    return row[-1]


def test_alignment_is_a_longest_common_subsequence():
    chance = random.Random(4)
    for _ in range(300):
        a, b = ([chance.choice("abcdef") for _ in range(chance.randrange(14))] for _ in range(2))
        shared = [line for line, alone in zip(a, page_text.unshared(a, b)) if not alone]
        rest = iter(b)
        assert len(shared) == longest_common(a, b) and all(line in rest for line in shared)


def test_long_pages_are_aligned():
    lines = [str(i) for i in range(20_000)]
    assert page_text.unshared(lines, lines[::2]) == [i % 2 == 1 for i in range(20_000)]


# Sharding

def test_shards_fit_and_split_only_where_needed(spark):
    rows = [(i, "x" * (i % 50), "kept") for i in range(2000)] + [(5000, "y" * 9000, None), (None, None, None), (5001, "é" * 10, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    found = sharding.assign_shards(table, 4000).collect()
    assert len(found) == len(rows)
    shards = defaultdict(list)
    for row in found:
        assert row["bytes"] == len((row["text"] or "").encode())
        shards[row["shard"]].append(row["bytes"])
    assert all(sum(sizes) <= 4000 or len(sizes) == 1 for sizes in shards.values())
    names = sorted(shards)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    for name in names:  # two halves that fit together would not have been split
        other = name[:-1] + "10"[int(name[-1])]
        if other in shards:
            assert sum(shards[name]) + sum(shards[other]) > 4000
    assert sharding.assign_shards(table.limit(0), 4000).count() == 0


def test_shards_are_written_one_folder_each(spark, tmp_path):
    table = spark.createDataFrame([(i, "t" * 100) for i in range(50)], "doc_id long, text string")
    sharded = sharding.assign_shards(table, 1000)
    sharding.write_shards(sharded, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 50
    assert len(list((tmp_path / "shards").glob("shard=*"))) == sharded.select("shard").distinct().count()


# Mixing

def targets_by_hand(sizes, weights=(5, 2, 1), repeats=3):
    """Share the words by weight, fix sources that exceed their limit, share the rest again."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_sources, target = sum(sizes.values()), set(order), {}
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        over = {s for s in open_sources if left * weight[s] / total >= repeats * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in open_sources}
        target |= {s: repeats * sizes[s] for s in over}
        left -= sum(repeats * sizes[s] for s in over)
        open_sources -= over
    return target


def check_mix(found, documents):
    sizes, taken, target, largest = defaultdict(int), defaultdict(int), {}, defaultdict(int)
    source_of = {d["doc_id"]: d["source"] for d in documents}
    for row in found:
        source = source_of[row["doc_id"]]
        sizes[source] += row["size"]
        taken[source] += row["size"] * len(row["shards"])
        largest[source] = max(largest[source], row["size"])
        target[source] = row["target"]
        assert len(row["shards"]) <= 3
    assert target == pytest.approx(targets_by_hand(sizes))
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1e-6 for s in sizes)


def test_mix_meets_targets_and_repeats_itself(spark, medium):
    documents = spark.read.parquet(os.path.join(medium, "documents.parquet"))
    found = mixing.mix_sources(documents).collect()
    check_mix(found, documents.select("doc_id", "source").collect())
    texts = {r["doc_id"]: len(r["text"].encode().split()) for r in documents.collect()}
    assert {r["doc_id"]: r["size"] for r in found} == texts
    assert sorted(mixing.mix_sources(documents.repartition(7)).collect()) == sorted(found)


def test_mix_of_odd_rows(spark):
    rows = [(i, "w " * (i % 9), [None, "a", "é", "hot"][min(3, i % 40)]) for i in range(400)] + [(900, None, "only null")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    check_mix(mixing.mix_sources(table).collect(), table.collect())
    assert mixing.mix_sources(table.limit(0)).count() == 0
    mixed = mixing.mixed_documents(table)
    assert mixed.columns == table.columns
    assert mixed.count() == sum(len(r["shards"]) for r in mixing.mix_sources(table).collect())


def test_quotas_split_exactly_and_like_draws_without_replacement(spark):
    quotas = spark.createDataFrame([(0, 300), (1, 100), (2, 0), (3, 1)], "nr int, quota long")
    found = mixing.split_quotas(quotas, 3, seed=1).collect()
    by_source, by_shard = defaultdict(int), defaultdict(int)
    for row in found:
        by_source[row["nr"]] += row["quota"]
        by_shard[row["shard"]] += row["quota"]
    assert by_source == {0: 300, 1: 100, 2: 0, 3: 1} and len(by_shard) == 8
    assert max(by_shard.values()) - min(by_shard.values()) <= 1
    first = [r["quota"] for seed in range(12) for r in mixing.split_quotas(quotas, 1, seed).collect() if (r["nr"], r["shard"]) == (1, 0)]
    # Mean 50 and variance 100 * 1/4 * 301/400 for 200 of 401 blocks.
    assert abs(np.mean(first) - 50) < 5 and 4 < np.var(first) < 60


# Neighbours

def exact_neighbours(vectors, queries_, k):
    out = {}
    for q in queries_:
        near = sorted((float(np.sqrt(((np.array(v) - np.array(vectors[q])) ** 2).sum())), i) for i, v in vectors.items() if i != q)
        out[q] = near[:k]
    return out


def test_neighbours_find_nine_in_ten(spark, medium, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 200)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 3)
    table = spark.read.parquet(os.path.join(medium, "embeddings.parquet"))
    vectors = {r["vec_id"]: r["embedding"] for r in table.collect()}
    asked = [i for i in vectors if i % 10 == 0]
    found = defaultdict(dict)
    for row in neighbours.nearest_neighbours(table, table.filter("vec_id % 10 = 0")).collect():
        found[row["query_id"]][row["vec_id"]] = row["score"]
    exact = exact_neighbours(vectors, asked, 10)
    hits = [i in found[q] for q in asked for _, i in exact[q]]
    assert np.mean(hits) >= 0.9 and all(len(found[q]) == 10 for q in asked)
    assert all(found[q][i] == pytest.approx(d) for q in asked for d, i in exact[q] if i in found[q])


def test_odd_vectors_take_no_part_and_ties_go_to_smaller_ids(spark):
    good = [(i, [1.0, 0.0, float(i >= 5)], 0) for i in range(8)]
    odd = [(20, None, 0), (21, [0.0, 0.0, 0.0], 0), (22, [1.0, None, 0.0], 0), (23, [float("nan"), 1.0, 1.0], 0), (24, [float("inf"), 1.0, 1.0], 0), (25, [], 0)]
    table = spark.createDataFrame(good + odd, "vec_id long, embedding array<float>, rank int")
    found = neighbours.nearest_neighbours(table, table, k=3).orderBy("query_id", "rank").collect()
    assert {r["query_id"] for r in found} == set(range(8))
    assert [r["vec_id"] for r in found if r["query_id"] == 2] == [0, 1, 3]
    assert [(r["vec_id"], r["score"]) for r in found if r["query_id"] == 6] == [(5, 0.0), (7, 0.0), (0, 1.0)]
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


# Classifiers

def area_under_curve(score, label):
    ranks = np.argsort(np.argsort(score))
    good = label == 1
    return (ranks[good].mean() - (good.sum() - 1) / 2) / (~good).sum()


@pytest.mark.parametrize("query, label, least", [(queries.document_toxicity, "toxic", 0.9), (queries.document_quality, "quality", 0.97)])
def test_held_out_labels_are_predicted(spark, data_root, query, label, least):
    folder = os.path.join(data_root, "sf0.1")
    scored = query(spark, folder).join(spark.read.parquet(os.path.join(folder, "labels.parquet")), "doc_id")
    held = scored.filter("held_out").select("score", label).toPandas()
    assert area_under_curve(held["score"].to_numpy(), held[label].to_numpy()) >= least
    assert scored.filter("score < 0 or score > 1 or score is null").count() == 0


def test_misspelt_insults_score_like_known_ones():
    # Made-up sentences; the insult stands for any learned word.
    rng = np.random.default_rng(0)
    words = [f"{a}{b}{c}" for a in ("ta", "lo", "mi") for b in ("ren", "dus", "pak") for c in ("o", "el", "is")]
    clean = [" ".join(rng.choice(words, 30)) for _ in range(300)]
    toxic = [" ".join([*rng.choice(words, 15), "blockhead", *rng.choice(words, 15)]) for _ in range(300)]
    model = toxicity.train(clean + toxic, [0] * 300 + [1] * 300)
    scores = model.scores(["taren you blockheadd midus", "taren lopako midus misel", "", "?!"])
    assert scores[0] > 0.5 > max(scores[1:])


def test_long_texts_score_the_same_in_slices():
    chance = np.random.default_rng(5)
    toxic, good = toxicity.ToxicityModel(chance.normal(size=toxicity.BUCKETS), -0.3), quality.train([], [])
    good = quality.QualityModel(*[chance.normal(0, 0.5, p.shape) for p in good.parameters()], 0.1)
    alphabet = list("abcdeABC12 .,!\n") + ["é", "漢", "  "]
    for length in (1, 7, 150, 3000):
        for text in ("".join(chance.choice(alphabet, length)), "x" * length, "?!" * length, "word " * length):
            whole = np.log(toxic.scores([text]) / (1 - toxic.scores([text])))
            assert [toxic.long_text_logit(text, size) for size in (1, 5, 64, 10_000)] == pytest.approx([whole[0]] * 4)
            assert [good.long_text_score(text, size) for size in (1, 3, 100)] == pytest.approx([good.scores([text])[0]] * 3, rel=1e-4)


def test_scores_do_not_depend_on_the_texts_beside():
    model = quality.train(["Fine words here.", "BAD!! BAD!!"] * 9, [1, 0] * 9)
    assert model.scores(["ab", "", "CD!", "ef"]) == pytest.approx([model.scores([t])[0] for t in ("ab", "", "CD!", "ef")], rel=1e-5)


@pytest.mark.parametrize("module, score, label", [(toxicity, toxicity.score_toxicity, "toxic"), (quality, quality.score_quality, "quality")])
def test_odd_rows_get_scores(spark, module, score, label):
    rows = [(1, None, "x"), (2, "", "x"), (3, "word " * 50_000, None), (3, "twice", None), (None, "no id", "y")]
    table = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 0), (3, 1), (2, None), (77, 1)], f"doc_id long, {label} int")
    for known in (labels, labels.limit(0)):
        found = score(table, known).collect()
        assert len(found) == 5 and all(0 <= r["score"] <= 1 for r in found)
    assert score(table.limit(0), labels).count() == 0


def test_repeated_ids_and_huge_texts_bring_no_more_to_learn_from(spark, monkeypatch):
    monkeypatch.setattr(texts, "TEACHING_CHARACTERS", 50)
    rows = spark.range(3000).selectExpr("1L as doc_id", "concat('copy ', id) as text").unionByName(
        spark.createDataFrame([(2, "two"), (3, "x" * 51), (4, None)], "doc_id long, text string"))
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (3, 0), (4, 0), (5, 1)], "doc_id long, toxic int")
    assert texts.labelled_sample(rows, labels, "doc_id", "text", "toxic", 10) == (["copy 0", "two", ""], [1, 0, 0])
