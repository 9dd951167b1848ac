"""Operators on small made-up tables, against plain Python versions."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from mirrorscan.llm import jaccard, language, mixing, packing, personal_data, quality, repeats, sharding, toxicity

SCHEMA = "doc_id long, text string, source string, id string, _report string"  # the last two clash with inner names


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choice(words, 70))
    texts = [" ".join(rng.choice(words, n)) for n in (1, 4, 60, 200, 900)]
    texts += [f"{texts[2]} {passage} x", f"y\n{passage}", texts[3], texts[3] + " z", "", None, "\n \t", "word " * 300, "Ünï 🙂 \x85" * 30]
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2]], SCHEMA)  # one row twice


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_quality_counts(docs, texts):
    rows = quality.quality_report(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        w = words_of(texts[r.doc_id])
        grams = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        twice = {j for i, g in enumerate(grams) if grams.count(g) > 1 for j in range(i, i + 3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(twice))
        assert r.kept <= (not r.base_failed)


def test_repeats_equal_brute_force(docs, texts):
    first = {}
    for i, t in texts.items():
        w = words_of(t)
        for k in range(len(w) - 49):
            first[tuple(w[k:k + 50])] = min(first.get(tuple(w[k:k + 50]), i), i)
    for r in repeats.remove_repeats(docs).collect():
        w = words_of(texts[r.doc_id])
        gone = {j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < r.doc_id for j in range(k, k + 50)}
        assert r.kept_text == " ".join(x for j, x in enumerate(w) if j not in gone)
        assert r.n_removed == len(gone)


def test_similar_texts_equal_brute_force(docs):
    def shingles(t):
        w = words_of(t or "")
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    rows = [(r.doc_id, shingles(r.text)) for r in docs.collect()]
    want = sorted((i, sum(bool(a) and len(a & b) >= 0.8 * len(a | b) for k, (_, b) in enumerate(rows) if k != n))
                  for n, (i, a) in enumerate(rows))
    got = jaccard.similar_texts(docs).collect()
    assert sorted((r.doc_id, r.n_links) for r in got) == want
    assert {r.doc_id: r.class_id for r in got}[8] == 3  # 3, 7 and 8 are one group


def test_packing_round_trip(docs, texts):
    model = packing.read_tokenizer()
    pieces = packing.pack_documents(docs.distinct(), model).toPandas()
    for i, own in pieces.groupby("doc_id"):
        ids = np.frombuffer(b"".join(own.sort_values("start").token_ids), np.uint32)
        exact = packing._encoders(model)[0].encode(texts[i], add_special_tokens=False).ids
        assert ids.tolist() == [*exact, packing.END_ID]
    sizes = pieces.token_ids.str.len() // 4
    assert (sizes.groupby(pieces.sequence_id).sum() == pieces.groupby("sequence_id").sequence_length.first()).all()


def test_shards_fit_also_when_all_rows_share_a_key(spark):
    rows = spark.range(3000).select(F.lit(7).alias("k"), F.lit(10).alias("b"))
    sums = sharding.assign_shards(rows, "k", F.col("b"), 5000).groupBy("shard").agg(F.sum("n_bytes")).collect()
    assert sum(s[1] for s in sums) == 30_000 and max(s[1] for s in sums) <= 5000


def test_mixing_uses_every_row_and_keeps_the_limit(docs):
    used = mixing.mix_sources(docs, max_repeats=2.0)
    assert {r.doc_id for r in used.collect()} == {r.doc_id for r in docs.collect()}
    assert used.agg(F.max("epoch")).first()[0] <= 1


def test_personal_data(spark):
    # made up for the test: no such people, cards or hosts
    text = "é mail a.b@c-d.org, card 4111 1111 1111 1111, host 10.0.0.255 or 10.0.0.256, call +1 (555) 010-9999."
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.personal_data(rows).collect()}
    assert [text[s.start:s.stop] for s in found[1].base] == [
        "a.b@c-d.org", "10.0.0.255", "4111 1111 1111 1111", "+1 (555) 010-9999"]
    assert found[2].spans == [] and found[3].spans == []
    assert "[CARD], host [IP]" in personal_data.redact(rows).filter("doc_id = 1").first().text


def test_language_of_odd_texts(spark):
    rows = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate(
        [("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 5)], "doc_id long, text string, lang string")
    model = language.fit_languages(rows)
    odd = spark.createDataFrame([(1, "the dog"), (2, "die Katze"), (3, None), (4, "12 !")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language.identify_languages(odd, model).collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "und"}


def test_disguised_words_are_restored(spark):
    # made up for the test: mild insults in disguise
    trigrams = toxicity.fit_trigrams(spark.createDataFrame([("idiot moron loser pathetic stupid " * 5,)], "text string"))
    for noisy, plain in {"m0r0n": "moron", "i d i o t": "idiot", "loooooser": "loser", "$tupid": "stupid"}.items():
        assert toxicity.plain_text(noisy, trigrams) == plain


def test_character_model_knows_texts_without_labels(spark):
    # made up for the test
    rows = [(i, "you idiot" if i % 2 else "good day") for i in range(20)]
    docs = spark.createDataFrame([*rows, (20, "zebra"), (21, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, toxic int")
    assert "zeb" in toxicity.fit_toxicity(docs, labels).trigrams


def test_restored_and_plain_readings_compete(spark):
    # made up for the test: mild insults in disguise, and words that only look disguised
    words = "idiot moron kill ass hello good book see all you free user class " * 5
    trigrams = toxicity.fit_trigrams(spark.createDataFrame([(words,)], "text string"))
    for noisy, plain in {"i d 1 0 t": "idiot", "m 0 r 0 n": "moron", "ki11": "kill", "a$$": "ass", "iiddiioott": "idiot",
                         "idiott": "idiot"}.items():
        assert toxicity.plain_text(noisy, trigrams) == plain
    for text in ("hello! good book", "(see all", "user1", "100", "1 0 4 5 7", "class"):
        assert toxicity.plain_text(text, trigrams) == text


def test_short_addresses_and_wide_phone_numbers_are_found(spark):
    # made up for the test
    texts = ["host 1.23.4.5 only", "2.0.10.1", "call +123456      78"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [texts[r.doc_id][s.start:s.stop] for s in r.base] for r in personal_data.personal_data(rows).collect()}
    assert found == {0: ["1.23.4.5"], 1: ["2.0.10.1"], 2: ["+123456      78"]}


def test_disguised_addresses_are_redacted(spark):
    # made up for the test: no such people, hosts or numbers
    texts = [f"write to name{i}@host{i % 7}.com today" for i in range(300)]
    texts += [f"write to name{i} [at] host{i % 7} [dot] com today" for i in range(60)]
    texts += [f"sizes {i}, 20, 30, 4 in stock" for i in range(100)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.redact(rows).collect()}
    assert {clean[i] for i in range(360)} == {"write to [EMAIL] today"}
    assert all(clean[i] == texts[i] for i in range(360, 460))


def test_threshold_follows_all_proposals_and_not_the_evened_sample(spark):
    # made up for the test; one proposal in 300 isn't confirmed, though it looks like the others
    rows = spark.range(6000).select(
        F.col("id").alias("key"), F.lit(0).alias("kind"), F.lit(0).alias("start"), F.lit("a@b.org").alias("match"),
        F.lit("").alias("before"), F.lit("").alias("after"), (F.col("id") % 300 != 0).alias("confirmed"))
    assert personal_data.fit_judge(rows, per_label=40) is not None


def test_long_passages_are_restored_whole(spark):
    # made up for the test: a mild insult in letters set apart
    trigrams = toxicity.fit_trigrams(spark.createDataFrame([("you are an idiot and a pathetic loser " * 5,)], "text string"))
    said = "youareanidiotandapatheticloser"
    once = toxicity.plain_text(" ".join(said), trigrams)
    for n in (3, 7, 200):
        restored = toxicity.plain_text(" ".join(said * n), trigrams)
        assert restored.replace(" ", "") == said * n
        assert restored.count("idiot") == n * once.count("idiot")


def test_letters_of_other_scripts_are_no_noise(spark):
    trigrams = toxicity.fit_trigrams(spark.createDataFrame([("good book",)], "text string"))
    assert toxicity.plain_text("\u54c8\u54c8\u54c8 \u5988\u5988", trigrams) == "\u54c8\u54c8\u54c8 \u5988\u5988"


def test_texts_with_a_common_header(spark):
    rng = np.random.default_rng(6)
    words = np.array([f"w{i}" for i in range(3000)])
    header = " ".join(rng.choice(words, 30))
    texts = [f"{header} {' '.join(rng.choice(words, 40))}" for _ in range(1300)]
    for k in range(0, 400, 4):  # near copies of some
        texts.append(texts[k] + f" end{k}")
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [frozenset(zip(*(t.split()[i:] for i in range(5)))) for t in texts]
    links = dict.fromkeys(range(len(texts)), 0)
    for i, a in enumerate(sets):
        for j in range(i):
            if len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                links[i] += 1
                links[j] += 1
    found = {r.doc_id: r.n_links for r in jaccard.similar_texts(rows).collect()}
    assert found == links and sum(links.values()) >= 200


def test_only_texts_that_share_a_band_are_compared():
    bands = np.array([[1, 2], [3, 2], [3, 4], [5, 6]])
    a, b = np.nonzero(np.triu(jaccard._meeting(bands), 1))
    assert list(zip(a.tolist(), b.tolist())) == [(0, 1), (1, 2)]


def test_many_addresses_in_one_text(spark):
    # made up for the test
    gaps = [" é ", ", ", " and ", "\n"]
    text = "".join(f"{gaps[i % 4]}n{i}@host.org" if i % 3 else f"{gaps[i % 4]}10.0.{i % 256}.7" for i in range(3000)) + " end"
    rows = spark.createDataFrame([(1, text, 5), (2, "none", 6)], "doc_id long, text string, _key long")
    found = {r.doc_id: r for r in personal_data.personal_data(rows).collect()}[1]
    expected = sorted((0 if "@" in m[0] else 1, m.start(), m.end()) for m in re.finditer(r"[\w@.]*[@.][\w.]+", text))
    assert [tuple(s) for s in found.base] == expected and len(expected) == 3000
    clean = {r.doc_id: r for r in personal_data.redact(rows).collect()}
    assert clean[1].text == re.sub(r"[\w@.]*[@.][\w.]+", lambda m: "[EMAIL]" if "@" in m[0] else "[IP]", text)
    assert tuple(clean[2]) == (2, "none", 6)  # a column of any name stays as it is


def test_proposals_against_strict_spans(spark):
    rng = np.random.default_rng(0)

    def spans(n):
        return [(int(k), int(a), int(a + n)) for k, a, n in zip(rng.integers(0, 4, n), rng.integers(0, 300, n), rng.integers(1, 9, n))]
    texts = [(key, spans(60), [(*s, "", "", "") for s in spans(60)]) for key in range(5)]
    found = spark.createDataFrame(texts, f"key long, base {personal_data.SPAN}, loose {personal_data.MATCHES}")
    expected = sorted((key, *p[:3], any(b[0] == p[0] and b[1] < p[2] and b[2] > p[1] for b in base), any(b[1] < p[2] and b[2] > p[1] for b in base))
                      for key, base, loose in texts for p in loose)
    got = personal_data._compared(found).select("key", "kind", "start", "stop", "confirmed", "taken").collect()
    assert sorted(map(tuple, got)) == expected
