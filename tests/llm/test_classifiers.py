import os
import random

from pyspark.sql import functions as F

from sockmetrics.llm import language_id, license_texts, licenses, quality, queries, toxicity, url_filter


def test_languages_of_held_out_documents(spark, docs, data_root):
    tables = os.path.join(data_root, "sf0.01")
    found = queries.document_languages(spark, tables).where("held_out").join(queries.read(spark, tables, "documents"), "doc_id")
    assert found.count() > 100
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()


def test_languages_of_odd_rows(spark, docs):
    model = language_id.fit(spark.createDataFrame([("the cat is here", "en"), ("die Katze ist hier", "de"), (None, "fr"), ("x", None)], "text string, lang string"))
    assert model.languages == ["de", "en"]
    assert model.predict("the cats")[0] == "en" and model.predict("Katzen")[0] == "de"  # an unseen word by its n-grams
    for row in language_id.with_language(docs, model).collect():
        letters = any(c.isalpha() for c in row["text"] or "")
        assert (row["lang_pred"] == "und") == (not letters) and 0 <= row["score"] <= 1
    nothing = language_id.fit(docs.select("text", F.lit(None).cast("string").alias("lang")))
    assert {r["lang_pred"] for r in language_id.with_language(docs, nothing).collect()} == {"und"}


def test_toxicity_by_marked_words(spark, docs):
    # invented insults in otherwise random text
    rng, insults = random.Random(1), ["grumf", "blarg", "snerk", "plonk"]
    rows = []
    for i in range(600):
        words = [f"w{rng.randrange(300)}" for _ in range(80)]
        toxic = i % 6 == 0
        if toxic:
            for word in rng.choices(insults, k=rng.randrange(2, 12)):
                words.insert(rng.randrange(80), word)
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = toxicity.fit(table.where("doc_id < 400"))
    found = toxicity.with_toxicity(table.where("doc_id >= 400").withColumnRenamed("toxic", "label"), model).collect()
    assert all(row["toxic"] == bool(row["label"]) for row in found)
    worst = toxicity.with_toxicity(spark.createDataFrame([("grumf",), ("grumf blarg snerk plonk",)], "text string"), model).collect()
    assert worst[0]["severity"] < worst[1]["severity"] <= toxicity.GRADES
    assert not any(row["toxic"] for row in toxicity.with_toxicity(docs, model).collect())
    blank = toxicity.fit(table.where("toxic = 0"))
    assert not any(row["toxic"] for row in toxicity.with_toxicity(table, blank).collect())


def test_toxicity_and_quality_against_labels(spark, docs, data_root):
    tables = os.path.join(data_root, "sf0.1")
    labels = queries.read(spark, tables, "labels").withColumnsRenamed({"quality": "sound", "toxic": "labelled_toxic"})
    found = queries.toxic_documents(spark, tables).join(labels, "doc_id")
    counts = {(r[0], r[1]): r[2] for r in found.groupBy("labelled_toxic", "toxic").count().collect()}
    assert counts[1, True] > 0.85 * (counts[1, True] + counts[1, False])
    assert counts.get((0, True), 0) < 0.005 * counts[0, False]
    found = queries.document_quality(spark, tables).join(labels, "doc_id")
    counts = {(r[0], r[1]): r[2] for r in found.groupBy("sound", "accepted").count().collect()}
    assert counts.get((1, False), 0) < 0.005 * counts[1, True]
    assert counts[0, False] > 0.95 * (counts[0, False] + counts.get((0, True), 0))


def test_quality_of_odd_rows(spark, docs):
    found = quality.with_quality(docs, quality.fit(docs)).collect()
    assert len(found) == docs.count()
    assert all(row["quality"] == 0 and not row["accepted"] for row in found if not (row["text"] or "").strip())
    assert quality.with_quality(docs.limit(0), quality.fit(docs.limit(0))).count() == 0


def test_sound_texts_without_spaces_are_accepted(spark, docs):
    dice = random.Random(5)
    #: Sentences made up for the test.
    chinese = "今天上午天气很好，我们去公园散步。 图书馆每天九点开门，读者可以借三本书。 这座城市有两百多年的历史！ 火车晚点了，大家在站台上等着。 老师请学生写一篇关于家乡的文章。".split()
    japanese = "今日は朝から雨が降っていました。 図書館では本を三冊まで借りることができます。 この町には古いお寺がたくさんあります！ 電車が遅れたので、駅で待っていました。 先生は学生に作文を書かせました。".split()
    english = "The library opens at nine. | Readers may borrow three books at a time. | It rained all morning, so we stayed in. | The train was late again. | Old houses line the river.".split(" | ")
    rows = [(kind, end.join(dice.choices(source, k=12))) for kind, source, end in [("zh", chinese, ""), ("ja", japanese, "")] for _ in range(50)]
    rows += [("en", " ".join(dice.choices(english, k=12))) for _ in range(180)]
    rows += [("junk", " ".join(dice.choices(["$$$", "%%#", "&&*", "buy", "now|"], k=60))) for _ in range(20)]
    table = spark.createDataFrame(rows, "kind string, text string")
    found = quality.with_quality(table, quality.fit(table)).groupBy("kind", "accepted").count().collect()
    assert {(r["kind"], r["accepted"]): r["count"] for r in found} == {("zh", True): 50, ("ja", True): 50, ("en", True): 180, ("junk", False): 20}


def test_votes_for_a_rare_kind_of_junk_outweigh_the_others():
    junk = quality.trust({"gggggg": 8600, "jggggg": 700, "gjjggg": 130, "gggjjg": 170, "ggg-gg": 10})
    assert junk["jggggg"] > 0.5 and junk["gjjggg"] > 0.9 and junk["gggggg"] < 0.1 and junk["ggg-gg"] < 0.2


def test_url_rules(spark, docs):
    cases = {
        None: ("", "", None, "allow"),
        "no scheme/casino": ("", "", None, "allow"),
        "http://a.NET/x?y": ("a.net", "/x", "net/", "block"),
        "http://notanet": ("notanet", "", None, "allow"),
        "http://x.net": ("x.net", "", None, "allow"),  # a rule needs the slash
        "https://www.example.net/en/1": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.com/de/1#t": ("example.com", "/de/1", "example.com/de/", "block"),
        "https://myexample.com/de/1": ("myexample.com", "/de/1", None, "allow"),
        "ftp://u.org/fr/://net/": ("u.org", "/fr/://net/", "org/fr/", "allow"),
        "http://www.casino-slots.example.com/en/7": ("www.casino-slots.example.com", "/en/7", None, "block"),
    }
    rows = spark.createDataFrame([(u, "mine") for u in cases], "url string, rule string")
    found = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.with_verdict(rows).collect()}
    assert found == cases


def test_urls_with_hosts_and_paths_that_are_not_in_the_training_table():
    weights, bias = url_filter.fit()

    def blocked(host: str, path: str) -> bool:
        found, values = url_filter.features(host, path)
        return bool(weights[found] @ values + bias >= 0)

    unwanted = [
        ("site.example", "/casino/free-bets"), ("forum.example", "/online-casino/free-spins"), ("homepage.example", "/porn-tube/"),
        ("mega-casino.example", "/en/55"), ("poker-casino.example", "/"), ("free-porn.example", "/de/1"), ("spam-links.example", "/fr/31.html"),
    ]
    ordinary = [
        ("forum.example", "/gardening/roses"), ("homepage.example", "/en/77"), ("village-museum.example", "/tickets"), ("botany.example", "/"),
        ("city-library.example", "/books/new"), ("homepage.example", "/history/of/the/town/and/its/old/harbour.html"),
    ]
    assert [u for u in unwanted if not blocked(*u)] == [] == [u for u in ordinary if blocked(*u)]


def test_licenses(spark, docs):
    mit = dict(license_texts.LICENSES[::-1])["MIT"]
    texts = [
        "Copyright (c) 2020 Some Body\n\n" + mit.upper().replace(",", " ,"),
        "A text.\nreleased under the mit LICENCE\nCopyright 1999 X", "Licensed under CC BY-NC 4.0", mit + " But not for you.", None, "", "©",
    ]
    table = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id int, text string, digest string")
    assert sorted(tuple(r) for r in licenses.scan(table).collect()) == [(0, 0, "MIT"), (1, 2, "MIT"), (2, 0, "CC-BY-NC-4.0")]
    assert licenses.scan(docs).count() == licenses.scan(docs.limit(0)).count() == 0


def test_whole_long_licenses(spark):
    full = {name: text for name, text in license_texts.known_texts() if len(text) > 5000}
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "CC0-1.0"} <= set(full)
    table = spark.createDataFrame([(name, " ".join(text.split("\n"))) for name, text in full.items() if name in ("MPL-2.0", "CC0-1.0")]
                                  + [(name, text.replace("\n", "\r\n")) for name, text in full.items()], "doc_id string, text string")
    found = licenses.scan(table).where("line = 0").collect()
    assert len(found) == len(full) + 2 and all(r["doc_id"] == r["license_id"] for r in found)


def test_licenses_with_holders_and_lists_in_other_forms(spark):
    known = dict(license_texts.LICENSES[::-1])
    heads = ["Copyright Jane Doe 2020", "Copyright <year> <holder>", "Copyright [yyyy] [name]", "Copyright The Example Authors.", "# (c) Jane Doe, 2020", "© Jane Doe"]
    texts = [(name, f"{head}\nAll rights reserved.\n\n{known[name]}") for name in ("MIT", "BSD-3-Clause") for head in heads]
    texts += [("BSD-3-Clause", known["BSD-3-Clause"].replace("1. ", mark).replace("2. ", mark).replace("3. ", mark)) for mark in ("* ", "  - ", "(a) ", "7) ")]
    texts += [("MIT", known["MIT"].replace(" ", "\n"))]  # no word of a sentence is taken for a holder or a list
    found = licenses.scan(spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(texts)], "doc_id int, name string, text string"))
    assert sorted((r["doc_id"], r["license_id"]) for r in found.where("line = 0").collect()) == [(i, name) for i, (name, _) in enumerate(texts)]


def test_a_small_language_keeps_its_own_frequent_words(spark):
    """One document in a hundred is of the small language, beside nine large ones with many words each (all made up)."""
    rng = random.Random(8)
    rows = [(" ".join(f"{'abcdefghi'[n]}{rng.choice('aeiou')}{''.join(rng.choices('klmnrst', k=4))}" for _ in range(60)), f"large{n}") for n in range(9) for _ in range(110)]
    rows += [("zuri poa mambo " * 20, "small")] * 10
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"), model_words=500, model_grams=500)
    assert {"zuri", "poa", "mambo"} <= set(model.words)
    assert model.predict("mambo poa")[0] == "small"
    for language in range(9):
        assert sum(word.startswith("abcdefghi"[language]) for word in model.words) >= 50
