"""Corpus jobs against plain Python on small made-up documents."""

import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopsignal.llm import host_quality, language_model, mixture_raking, mixture_shards, queries, quoted_threads, rating_model, shingle_join, site_lines, template_leaks, token_counts, word_topics
from shopsignal.llm.tables import stored
from shopsignal.llm.words import sliced

from .conftest import prose

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return SPACE.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_similarity_groups_equal_all_pairs(corpus):
    rows = [r for r in corpus.where("doc_id is not null").distinct().collect()]
    sets = {}
    for r in rows:
        w = words(r.text)
        sets[r.doc_id] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    lowest = {d: d for d in sets}
    for _ in range(5):
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similarity_groups(corpus).collect() if r.doc_id is not None}
    assert found == {d: (len(s), lowest[d]) for d, s in sets.items()}
    assert len(set(lowest.values())) < len(lowest)


def test_common_passages_do_not_hide_links(spark):
    shared = prose(7, 120)
    rows = [(i, f"{shared} {prose(1000 + i, 25)}" if i < 60 else f"{prose(i, 60)} {shared}") for i in range(90)]
    found = {r.doc_id: r.component_id for r in shingle_join.similarity_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sets = {i: {tuple(t.split()[j : j + 5]) for j in range(len(t.split()) - 4)} for i, t in rows}
    for a in sets:
        for b in sets:
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                assert found[a] == found[b]
    assert all(found[i] == i for i in range(60, 90))


def test_text_statistics(corpus):
    for r in host_quality.text_statistics(corpus.select("doc_id", "text")).collect():
        w = SPACE.findall(r.text or "")
        runs = Counter(zip(w, w[1:], w[2:]))
        covered = {j for i in range(len(w) - 2) if runs[tuple(w[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))


def test_host_verdict_needs_more_than_a_few_failures(spark):
    good, bad = prose(1, 80), "#$% " * 60 + prose(2, 60)
    rows = [(i, bad if i % 10 else good, "spam") for i in range(100)] + [(100 + i, good, f"h{i % 20}") for i in range(400)] + [(900, bad, "tiny"), (901, good, None)]
    judged = {r.doc_id: r for r in host_quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len(judged) == len(rows)
    assert judged[10].host_failed and not judged[10].kept
    assert judged[100].kept and judged[901].kept and not judged[901].host_failed


def test_shards_are_even_and_mixed(spark):
    rows = [(i, "big" if i % 3 else f"s{i % 5}") for i in range(1003)] + [(None, None)] * 2
    out = mixture_shards.assign_shards(spark.createDataFrame(rows, "doc_id long, source string"), 8).collect()
    slots, mixture = {}, Counter((r.shard, r.source) for r in out)
    for r in out:
        slots.setdefault(r.shard, []).append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert sorted(slots) == list(range(8)) and sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sources = Counter(r.source for r in out)
    assert all(abs(mixture[s, name] - n / 8) <= len(sources) for s in range(8) for name, n in sources.items())


def test_small_sources_spread_over_all_shards(spark):
    rows = [(i, "large" if i < 800 else f"small{i}") for i in range(1600)]
    placed = mixture_shards.assign_shards(spark.createDataFrame(rows, "doc_id long, source string"), 16).collect()
    large = Counter(r.shard for r in placed if r.source == "large")
    assert Counter(r.shard for r in placed) == {s: 100 for s in range(16)}
    assert all(30 <= large[s] <= 70 for s in range(16))


def test_site_lines(spark):
    rows = [(i, "a.org", f"Menu\nstory {i}\n\nMenu") for i in range(6)] + [(9, "b.org", "Menu\nother"), (10, None, None), (11, "b.org", "")]
    out = {r.page: r for r in site_lines.drop_site_lines(spark.createDataFrame(rows, "page long, host string, text string"), "page", "host", "text").collect()}
    assert [(out[i].text, out[i].n_lines, out[i].n_dropped) for i in (0, 9)] == [("story 0", 3, 2), ("Menu\nother", 2, 0)]
    assert out[10].text is None and out[11].text == ""


def test_quotes_lead_to_the_message_answered(spark):
    # A made-up mail thread.
    rows = [(1, 0, "a", "Where is it?"), (1, 1, "b", "> where  is it?\nOn its way."), (1, 2, "a", "> > Where is it?\n> On its way.\nThanks"), (1, 3, "c", "> never said\nHm"), (1, None, "c", None)]
    out = {r.turn: r for r in quoted_threads.link_quotes(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert [(out[t].text, out[t].parent_turn, out[t].root_turn, out[t].depth) for t in range(4)] == [
        ("Where is it?", None, 0, 0),
        ("On its way.", 0, 0, 1),
        ("Thanks", 1, 0, 2),
        ("Hm", None, 3, 0),
    ]


def test_partial_quotes_lead_to_the_message_answered(spark):
    # A made-up mail thread: one line quoted, answers between quoted lines, one sentence quoted.
    rows = [
        (1, 0, "a", "Hello.\nWhere is it?\nWhat does it cost? I have ten."),
        (1, 1, "b", "> Where is it?\nOn its way.\nBy ship."),
        (1, 2, "c", "> Hello.\nHi.\n> Where is it?\nNo idea."),
        (1, 3, "a", "> What does it cost?\nTwelve."),
        (1, 4, "a", "> By  ship.\nThanks"),
        (2, 5, "a", "> By ship.\nAnother thread"),
    ]
    out = {r.turn: r for r in quoted_threads.link_quotes(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert [(out[t].parent_turn, out[t].root_turn) for t in range(6)] == [(None, 0), (0, 0), (0, 0), (0, 0), (1, 0), (None, 5)]


def test_raking_meets_the_targets(spark):
    rows = [("a", "x", 50)] * 60 + [("a", "y", 50)] * 20 + [("b", "x", 50)] * 10 + [("b", "y", 50)] * 10 + [(None, "x", None)]
    df = spark.createDataFrame(rows, "source string, lang string, n long")
    targets = {"source": {"a": 0.5, "b": 0.5}, "lang": {"x": 0.7, "y": 0.3}}
    out = mixture_raking.sampling_rates(df, ["source", "lang"], "n", targets=targets).collect()
    mass = Counter()
    for r in out:
        mass[r.source] += (r.n or 0) * r.sampling_rate
        mass[r.lang] += (r.n or 0) * r.sampling_rate
    assert len(out) == len(rows) and mass["a"] == pytest.approx(mass["b"], rel=1e-3)
    assert mass["x"] / (mass["x"] + mass["y"]) == pytest.approx(0.7, rel=1e-3) and max(r.sampling_rate for r in out) == 1.0


def test_a_rare_cell_does_not_lower_other_rates(spark):
    rows = [("a", "x", 50)] * 60 + [("b", "x", 50)] * 40
    rates = []
    for rare in ([], [("c", "z", 1)]):
        df = spark.createDataFrame(rows + rare, "source string, lang string, n long")
        out = mixture_raking.sampling_rates(df, ["source", "lang"], "n", keep=0.8).collect()
        assert sum(r.n * r.sampling_rate for r in out) == pytest.approx(0.8 * sum(r.n for r in out))
        rates.append({r.source: r.sampling_rate for r in out})
    assert rates[1]["c"] == 1.0 and all(rates[1][k] == pytest.approx(rates[0][k], rel=0.01) for k in "ab")


@pytest.mark.parametrize("local", [500_000, 0])
def test_every_category_has_its_own_target(spark, monkeypatch, local):
    monkeypatch.setattr(mixture_raking, "LOCAL_CELLS", local)
    rows = [(f"host{i}", "xy"[k % 2], 10 + i) for i in range(150) for k in range(2 + i % 3)]
    out = mixture_raking.sampling_rates(spark.createDataFrame(rows, "source string, lang string, n long"), ["source", "lang"], "n").collect()
    before, after = Counter(), Counter()
    for r in out:
        before[r.source] += r.n
        after[r.source] += r.n * r.sampling_rate
    scale = after["host0"] / before["host0"] ** 0.7
    assert all(after[h] == pytest.approx(scale * n**0.7, rel=1e-3) for h, n in before.items())


def test_topics_are_evened_out_inside_their_language(spark):
    rows = [("x", "x1")] * 60 + [("x", "x2")] * 20 + [("y", "y1")] * 19 + [("y", "x1")]
    df = spark.createDataFrame(rows, "lang string, topic string").withColumn("n", F.lit(10))
    out = mixture_raking.sampling_rates(df, ["lang", "topic"], "n", evenness=0.5, within={"topic": "lang"}).collect()
    mass = Counter()
    for r in out:
        mass[r.lang] += r.sampling_rate
        mass[r.lang, r.topic] += r.sampling_rate
    assert mass["x"] / mass["y"] == pytest.approx(2) and mass["x", "x1"] / mass["x", "x2"] == pytest.approx(3**0.5)


def test_topics_follow_the_words(spark):
    # Made-up texts on three subjects: the same common words, other subject words.
    rng = random.Random(3)
    common = ["the", "of", "and", "to", "in"]
    rows = [(i, " ".join(rng.choice(common) if rng.random() < 0.5 else f"subject{i % 3}word{rng.randrange(60)}" for _ in range(80))) for i in range(300)]
    df = spark.createDataFrame([*rows, (300, None), (301, " ")], "doc_id long, text string")
    out = {r.doc_id: r.read for r in df.select("doc_id", word_topics.text_topic(df, word_topics.learn_topics(df)).alias("read")).collect()}
    assert all(out[i].words == 80 for i in range(300)) and [tuple(out[i]) for i in (300, 301)] == [(None, 0)] * 2
    subjects = {}
    for i in range(300):
        subjects.setdefault(out[i].topic, set()).add(i % 3)
    assert len(subjects) >= 3 and all(len(s) == 1 for s in subjects.values())


def test_leaks_with_new_parameters(spark):
    item = "The farmer asked Anna to carry 12 kg of apples and 7 bags of flour up the long hill, then 12 more at noon."
    copies = {1: item, 2: item.replace("12", "31").replace("Anna", "Omar"), 3: item.replace("12", "31", 1).replace("12", "45").replace("flour", "rice"), 4: prose(5, 300), 5: None, 6: ""}
    docs = spark.createDataFrame([(k, v and f"{prose(k, 50)}. {v} {prose(k + 9, 50)}") for k, v in copies.items()], "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, None), (3, "short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id): r.altered for r in template_leaks.find_leaks(docs, items).collect()} == {(1, 1): False, (2, 1): True}
    assert {r.doc_id for r in template_leaks.without_leaks(docs, items).collect()} == {3, 4, 5, 6}


def test_token_counts_equal_the_library(corpus):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = Counter((r.doc_id, len((r.text or "").encode()), len(pieces.encode(r.text or ""))) for r in corpus.collect())
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(corpus, model).collect()) == texts


@pytest.mark.parametrize("frequent", [1 << 20, 8])
def test_text_scores(corpus, monkeypatch, frequent):
    monkeypatch.setattr("shopsignal.llm.term_sums.FREQUENT", frequent)
    rows = corpus.where("doc_id is not null").collect()
    held = {r.doc_id: zlib.crc32(str(r.doc_id).encode()) % 7 == 2 for r in rows}
    counts = Counter(w for r in rows if not held[r.doc_id] for w in [*words(r.text), None])
    total = sum(counts.values())
    out = language_model.score_texts(corpus.where("doc_id is not null"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2).collect()
    texts = {r.doc_id: [*words(r.text), None] for r in rows}
    assert len(out) == len(rows)
    for r in out:
        own = texts[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(base, rel=1e-9) and r.score < 0


def test_scores_of_held_out_texts_beat_word_frequencies_however_partitioned(spark):
    # Made-up texts in which the word before tells the next word's ending.
    rng, rows = random.Random(5), []
    for i in range(700):
        kinds = [rng.randrange(3)]
        for _ in range(60):
            kinds.append((kinds[-1] + (rng.random() < 0.9)) % 3)
        rows.append((i, " ".join(f"w{rng.randrange(40)}{('ka', 'lo', 'mi')[k]}" for k in kinds)))
    docs, sums = spark.createDataFrame(rows, "doc_id long, text string"), []
    for parts in (1, 64):
        out = language_model.score_texts(docs.repartition(parts), F.col("doc_id") % 7 == 2).where("held_out")
        sums.append(out.agg(F.sum("score"), F.sum("base_score")).first())
    assert all(score > 0.95 * base for score, base in sums)
    assert sums[0][0] == pytest.approx(sums[1][0], rel=0.005)


def test_rating_model_on_held_out_documents(spark):
    rows = [(i, prose(i, 30 + i % 200) + (" vile" if i % 4 == 1 else "") + (" ###" * 9 if i % 4 == 2 else ""), [2, 1, 0, 2][i % 4]) for i in range(600)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", 2)], "doc_id long, text string, kept int")
    model = rating_model.learn_ratings(docs, docs.where("doc_id < 400"), "kept", 3)
    out = {r.doc_id: r.kept for r in rating_model.rate_texts(docs, model).collect()}
    assert sum(out[i] == (g == 2) for i, _, g in rows[400:]) >= 190
    assert not out[900] and not out[901] and (model.thresholds[1:] > model.thresholds[:-1]).all()


def test_rating_takes_memory_for_a_part_of_the_texts():
    model = rating_model.RatingModel(np.ones(1 << rating_model.BITS), np.array([0.0, 1.0]))
    texts = pa.array([prose(i, 300) for i in range(2000)])
    rate = sliced(lambda part: pa.array(model.tails(part)[:, 0]))
    tracemalloc.start()
    rated = rate(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(rated) == len(texts) and peak < 40e6


def test_fitting_takes_little_more_memory_than_the_features():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(1, 1 << rating_model.BITS, 5000)).astype(np.int32) for _ in range(2000)]
    grades = np.arange(2000) % 3
    sets = [np.append(np.int32(0), s) if g == 2 else s for s, g in zip(sets, grades)]
    tracemalloc.start()
    model = rating_model.fit(sets, grades, 3, steps=20)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert model.weights[0] > 0 and peak < 3 * sum(s.nbytes for s in sets)


def test_stored_tables_are_computed_in_batches_of_few_bytes(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["rows", "bytes"])

    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(limit, None)
    texts = spark.range(0, 40, 1, 1).select(F.expr("repeat('x', if(id = 7, 9000000, 1000000))").alias("text"))
    found = stored(texts.mapInArrow(sizes, "rows long, bytes long"), "batch-sizes").collect()
    assert sum(r.rows for r in found) == 40 and max(r.bytes for r in found) < 15e6
    assert spark.conf.get(limit, None) == before


def test_empty_tables(spark, corpus):
    none = corpus.limit(0)
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    items = spark.createDataFrame([], "item_id long, text string")
    results = [
        shingle_join.similarity_groups(none),
        host_quality.judge_documents(none),
        mixture_shards.assign_shards(none),
        site_lines.drop_site_lines(none, "doc_id", "source", "text"),
        mixture_raking.sampling_rates(none, ["source", "lang"], "shard"),
        queries.keep_mixture(spark, none, ""),
        template_leaks.find_leaks(none, items),
        token_counts.count_tokens(none, model),
        language_model.score_texts(none, F.lit(False)),
        rating_model.rate_texts(none, rating_model.learn_ratings(none, none, "shard", 3)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    assert rating_model.features(pa.array([None, ""]))[0].size == 0
