"""Languages, personal data, benchmark passages, licenses and nearest vectors."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from prepkit.llm import language, licenses, personal_data
from prepkit.llm.decontamination import BenchmarkIndex, closest_passage, drop_contaminated, find_benchmark_passages
from prepkit.llm.nearest_vectors import nearest_vectors
from prepkit.llm.words import WordHashes


def test_languages_of_unseen_texts(docs, spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.fit_languages(table, ~language.held_out(), per_language=60)
    found = language.predict_languages(table.filter(language.held_out() & F.col("lang").isNotNull()), model).collect()
    assert len(found) > 100 and sum(r["lang"] == r["lang_pred"] for r in found) > 0.97 * len(found)
    odd = language.predict_languages(docs([None, "", "123 !?"]), model).collect()
    assert [(r["lang_pred"], r["score"]) for r in odd] == [("und", 0.0)] * 3
    assert language.keep_identified(docs([])).count() == 0


def test_personal_data_positions(spark, tmp_path):
    # Made-up addresses and numbers; 4111... passes the card checksum, 4112... does not.
    texts = ["é a.b@c.org, 10.0.0.256 and 10.0.0.25", "4111 1111 1111 1111 or 4112 1111 1111 1111", "+1 (555) 010-9999.", None,
             "a@b x@y.z@w.v " + "1" * 3000 + "a" * 3000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in personal_data.document_personal_data(spark, str(tmp_path)).collect()}
    wanted = ["email:2:11,ip:28:37", "card:0:19", "phone:0:17", "", "email:4:9"]
    for i, spans in enumerate(wanted):
        assert rows[i]["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest(), (i, rows[i]["spans"])
    assert (rows[0]["n_email"], rows[0]["n_ip"], rows[1]["n_card"], rows[2]["n_phone"]) == (1, 1, 1, 1)


def test_phone_numbers_without_country_code_are_added(docs):
    # Made-up numbers: international ones to learn from, cards, dates and amounts that are no phone numbers.
    rng = random.Random(1)

    def n(count):
        return "".join(rng.choices("123456789", k=count))
    texts = [t for _ in range(150) for t in (f"ring +1 ({n(3)}) {n(3)}-{n(4)} now", f"card {n(16)} ok", f"at 10.{n(2)}.0.{n(2)} up",
                                             f"on 2024-0{n(1)}-1{n(1)} it was", f"paid {n(3)}.{n(3)}.{n(3)} in all")]
    national = ["030 1234 5678", "(030) 1234-5678", "(555) 010-9999"]
    rows, spans = personal_data.find_personal_data(docs(texts + [f"ring {t} now" for t in national]))
    added = [(r["kind"], r["value"]) for r in spans.filter("not strict").collect()]
    assert sorted(added) == sorted(("phone", t) for t in national)


def test_thresholds_count_every_labelled_span(spark):
    # Made-up numbers: 1,200 of 60,000 look like the wanted ones, and a sixth of those are something else.
    i, looks_right = F.col("id"), F.col("id") < 1200
    spans = spark.range(60_000).select(
        i.alias("row"), F.lit("phone").alias("kind"), F.lit(False).alias("strict"), F.lit(0).alias("start"),
        F.when(looks_right, "030 1234 5678").otherwise("12345678").alias("value"), F.lit("").alias("before"), F.lit("").alias("after"),
        F.when(i == 0, F.lit(None)).otherwise(looks_right & (i % 6 != 0)).alias("right"))
    assert personal_data.accept_wide_spans(spans).count() == 0


def test_data_beside_other_numbers_and_handles(docs):
    # Made-up addresses, handles and card numbers.
    texts = [f"{('write to', 'it was')[i // 2 % 2]} user{i}@{'mail.' * (i % 2)}example.com or thanks @bob{i} today" for i in range(100)]
    texts += ["12 4111 1111 1111 1111 x", "4111111111111111 5500000000000004", "see 999.10.0.0.25 there", "user (at) example (dot) com",
              "4111 1111 1111 1111 10.0.0.1"]
    rows, spans = personal_data.find_personal_data(docs(texts))
    added = [(r["kind"], r["start"], r["value"]) for r in spans.filter("not strict").collect()]
    assert sorted(added) == [("card", 0, "4111 1111 1111 1111"), ("card", 0, "4111111111111111"), ("card", 3, "4111 1111 1111 1111"),
                             ("card", 17, "5500000000000004"), ("email", 0, "user (at) example (dot) com"), ("ip", 8, "10.0.0.25")]


def test_benchmark_items_are_found_after_edits(spark, docs):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    items = [" ".join(rng.choices(words, k=n)) for n in (5, 14, 30, 60)]
    edited = items[2].split()
    del edited[4]
    edited[10], edited[20] = "changed", "Also,"
    texts = [" ".join(rng.choices(words, k=300)) + " " + t + " " + " ".join(rng.choices(words, k=50))
             for t in ("", items[0], items[1].upper(), " ".join(edited), items[3])] + [None, ""]
    table = spark.createDataFrame([(f"i{i}", t) for i, t in enumerate([*items, None, "too short"])], "item_id string, text string")
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in find_benchmark_passages(docs(texts), table).collect()}
    assert found == {(2, "i0"): 0, (3, "i1"): 0, (4, "i2"): 3, (5, "i3"): 0}
    assert sorted(r["doc_id"] for r in drop_contaminated(docs(texts), table).collect()) == [1, 6, 7]
    assert drop_contaminated(docs(texts), table.limit(0)).count() == 7


def test_closest_passage_equals_the_edit_table():
    rng = np.random.default_rng(5)
    for _ in range(200):
        item, text = rng.integers(0, 4, rng.integers(1, 9)), rng.integers(0, 4, rng.integers(0, 15))
        row = np.zeros(len(text) + 1, int)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = np.array(new)
        assert closest_passage(item, text)[0] == row.min()


def test_index_without_items_finds_nothing():
    assert list(BenchmarkIndex([]).search([WordHashes()("any text at all")])) == []


def test_licenses_in_texts(docs):
    texts = ["Intro.\nReleased under the MIT license\nmore", "nothing of the kind", None, "",
             "x " * 50 + licenses.TEMPLATES[3][1].replace("hereby", "") + " y" * 50]
    assert [(r["doc_id"], r["license"]) for r in licenses.find_licenses(docs(texts)).collect()] == [(1, "MIT"), (5, "ISC")]
    a, b = (np.array(x) for x in ([1, 1, 2, 3], [1, 2, 2, 4]))
    assert licenses.dice(a, b) == 0.5
    assert licenses.find_licenses(docs([])).count() == 0


def scan_all_passages(text, templates):
    """The best passage of each template by trying all; the one that shares most is kept, the rest searched again."""
    def bigrams(words):
        return np.array([hash(pair) for pair in zip(words, words[1:])])

    words, best = text.split(), {}

    def scan(low, high):
        found = []
        for t, (name, template) in enumerate(templates):
            whole = bigrams(template.split())
            passages = [(licenses.dice(bigrams(words[a : b + 1]), whole), -a, a - b) for a in range(low, high) for b in range(a + 1, high + 1)]
            similarity, start, width = max(passages, default=(0, 0, 0))
            if similarity >= 0.8:
                found.append((round(similarity * (len(whole) - width) / 2), similarity, start, -t, -width))
        if found:
            _, similarity, start, t, width = max(found)
            name = templates[-t][0]
            best[name] = max(best.get(name, (0,)), (similarity, start, width + 1))
            scan(low, -start)
            scan(width - start, high)
    scan(0, len(words) - 1)
    return [(name, similarity, -start, n) for name, (similarity, start, n) in sorted(best.items())]


def test_licenses_equal_a_scan_of_all_passages():
    rng, found = random.Random(5), 0
    for _ in range(60):
        templates = [(name, " ".join(rng.choices("abcdef", k=rng.randrange(2, 12)))) for name in "xyzxy"]
        text = " ".join([*rng.choices("abcdefgh", k=12), rng.choice(templates)[1], *rng.choices("abcdefgh", k=8), rng.choice(templates)[1]])
        wanted = scan_all_passages(text, templates)
        assert list(licenses.LicenseMatcher(templates)(text)) == wanted
        found += len(wanted)
    assert found > 60


def test_shortened_and_resembling_licenses_inside_longer_texts(tmp_path):
    match, around = licenses.LicenseMatcher(licenses.TEMPLATES), " ".join(f"word{i}" for i in range(200))
    for name, text in licenses.TEMPLATES:
        words = text.split()
        for part in (words, words[: -(-len(words) * 3 // 4)], words[len(words) // 5 :]):
            if len(words) > 30:
                assert [m[0] for m in match(f"{around} {' '.join(part)} {around}")] == [name]
    assert [m[0] for m in match("distributed under the MIT License, version 3")] == ["MIT"]
    both = f"{licenses.TEMPLATES[8][1]} {around} {licenses.TEMPLATES[9][1]}"
    assert [m[0] for m in match(both)] == ["GPL-2.0", "GPL-3.0"]
    (tmp_path / "Own-1.0.txt").write_text("Anyone may use this for a good purpose.")
    assert licenses.read_templates(str(tmp_path)) == [("Own-1.0", "Anyone may use this for a good purpose.")]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((12, 16))
    x = np.round(centres[rng.integers(0, 12, 1500)] + 0.5 * rng.standard_normal((1500, 16)), 3)
    x[1000:1200] = x[1000]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0, 10).collect()
    scores, hits = x @ x.T, 0
    assert len(found) == 75 * 10
    for r in found:
        wanted = [i for i in np.lexsort((np.arange(1500), -np.round(scores[r["query_id"]], 9))) if i != r["query_id"]][:10]
        hits += r["vec_id"] in wanted
        assert abs(r["score"] - scores[r["query_id"], r["vec_id"]]) < 1e-9
    assert hits >= 0.9 * len(found)
    same = sorted((r["rank"], r["vec_id"]) for r in found if r["query_id"] == 1000)
    assert [v for _, v in same] == list(range(1001, 1011)) or scores[1000].max() > scores[1000, 1000] + 1e-9
    assert nearest_vectors(table.limit(0), F.col("vec_id") % 20 == 0, 10).count() == 0


def test_changed_items_of_every_length_are_found():
    rng = random.Random(4)

    def words(n):
        return ["".join(rng.choices("abcdefghij", k=7)) for _ in range(n)]

    for length, changed in [(6, 0.16), (40, 0.18), (79, 0.18), (80, 0.18), (150, 0.18), (300, 0.18), (500, 0.18)]:
        items = [words(length) for _ in range(60)]
        index, texts = BenchmarkIndex([(i, " ".join(item)) for i, item in enumerate(items)]), []
        for item in items:
            copy = list(item)
            for at in rng.sample(range(length), int(changed * length)):
                copy[at] = words(1)[0]
            texts.append(WordHashes()(" ".join(words(30) + copy + words(30))))
        found = sum(text == item for text, item, *_ in index.search(texts))
        assert found >= 54, (length, found)


def test_short_items_and_scripts_without_spaces():
    items = [(1, "Name seven primes."), (2, "请问中国古代的四大发明是什么？"), (3, "中国的首都"), (4, "so it is"), (5, "two wordslong")]
    index, hashes = BenchmarkIndex(items), WordHashes()
    texts = ["first name seven PRIMES, then go on", "name eight primes", "他说：请问中国古代四大发明是什么？谢谢", "北京是中国的首都", "so it is, two wordslong"]
    assert [(t, index.ids[i], edits) for t, i, edits, _ in index.search([hashes(t) for t in texts])] == [(0, 1, 0), (2, 2, 1)]


def test_signs_that_are_no_letters_have_no_language():
    model = language.LanguageModel(["en"], np.ones((language.FEATURES, 1)), np.ones(language.FEATURES))
    assert model.predict("½ 12 ²") == (language.UNDETERMINED, 0.0) and model.predict("½ a")[0] == "en"
