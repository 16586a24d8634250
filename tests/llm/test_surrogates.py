"""All personal data here is made up for the tests."""

import re
import time

from pyspark.sql import functions as F

from boardlake.llm import surrogates
from boardlake.llm.surrogates import ANY, assign_surrogates, replace_personal_data
from boardlake.sources.tables import read_table


def replaced(spark, texts, key="k"):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    return {r.doc_id: r.text for r in replace_personal_data(docs, key).collect()}


def test_same_entity_same_surrogate_in_each_notation(spark):
    texts = ["call +1 (456) 555-2186 or mail Ann.Lee@mail8.example.com, now", "+1 456.555.2186", "ANN.LEE@mail8.example.com; 10.20.30.40 é 10.20.30.41",
             "card 4944 3394 9042 9605!", "4944339490429605", None, "", "nothing, here 12 345", "Frau Maria Huber traf Herr Jonas Huber. Г-жа Иванова"]
    out = replaced(spark, texts)
    phone = re.fullmatch(r"call \+1 \((\d{3})\) (\d{3})-(\d{4}) or mail (\w+\.\d\d@\w+\.example), now", out[0])
    assert phone and out[1] == "+1 " + ".".join(phone.groups()[:3]) and (phone[1], phone[2], phone[3]) != ("456", "555", "2186")
    mail, one, two = re.fullmatch(r"(\S+); ([\d.]+) é ([\d.]+)", out[2]).groups()
    assert mail == phone[4] and one != two and not {one, two} & {"10.20.30.40", "10.20.30.41"}
    assert out[3].startswith("card 4") and re.sub(r"\D", "", out[3]) == out[4] != "4944339490429605"
    assert sum(int(c) if i % 2 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(out[4])) % 10 == 0
    assert (out[5], out[6], out[7]) == (None, "", "nothing, here 12 345")
    names = re.fullmatch(r"Frau (\w+) \w+ traf Herr (\w+) \w+\. Г-жа ([а-яА-Я]+ва)", out[8])
    assert names[1] in surrogates.FIRST_NAMES["latin", "f"] and names[2] in surrogates.FIRST_NAMES["latin", "m"] and "Huber" not in out[8]
    assert replaced(spark, texts) == out != replaced(spark, texts, "other")


def test_full_and_short_names_share_their_parts(spark):
    out = replaced(spark, ["Frau Maria Huber kam. Frau Huber ging.", "Herr Huber", "Mme Maria Keller"] + [f"Mrs {n} Huber" for n in ("Ada", "Bea", "Cleo", "Dora", "Edda", "Fay", "Gail", "Hope", "Ivy")])
    given, family = re.fullmatch(r"Frau (\w+) (\w+) kam\. Frau \2 ging\.", out[0]).groups()
    assert out[1] == f"Herr {family}" and family != "Huber"
    assert out[2].startswith(f"Mme {given} ") and not out[2].endswith((family, "Keller"))
    assert len({out[i] for i in range(3, 12)} | {f"Mrs {given} {family}"}) == 10 and all(out[i].endswith(f" {family}") for i in range(3, 12))


def test_phones_of_several_countries_and_names_without_title(spark):
    phones = ["+34 612 345 678", "+33 6 12 34 56 78", "06 12 34 56 78", "+49 30 1234567", "030 1234567", "612 345 678", "+49 (30) 123456-78"]
    out = replaced(spark, [f"Tel. {p}, ab 9" for p in phones] + ["Maria Huber rief an. Frau Maria Huber's Hund mag Huber, Maria und Hubertus."])
    for i, p in enumerate(phones):
        new = out[i][5:-6]
        assert new != p and re.sub("[0-9]", "0", new) == re.sub("[0-9]", "0", p) and new[:3] == p[:3] * (p[0] == "+") + new[:3] * (p[0] != "+")
    given, family = out[7].split()[:2]
    assert out[7] == f"{given} {family} rief an. Frau {given} {family}'s Hund mag {family}, {given} und Hubertus." and (given, family) != ("Maria", "Huber")


def test_lists_of_numbers_keep_every_digit(spark):
    texts = ["values +12.5 13.25 14.75 15.5 16.5 17.5 18.5 19.5 20.5 21.5 end", "030 " + "12 " * 40, "+49" + " 30" * 12 + ".", "+34 612 345 678 2024 2025 2026"]
    out = replaced(spark, texts)
    assert [re.sub("[0-9]", "0", out[i]) for i in range(4)] == [re.sub("[0-9]", "0", t) for t in texts]
    assert "612 345 678" not in out[3]


def test_very_long_texts_take_no_longer_than_their_length(spark):
    texts = ["x@" + "a." * 20_000 + "a", "a" * 1_000_000, "a." * 500_000, "Ab" * 100_000 + "@mail.example.com"]
    started = time.monotonic()
    out = replaced(spark, texts)
    assert time.monotonic() - started < 60
    assert out[1] == texts[1] and out[2] == texts[2] and not out[0].startswith("x@a") and "mail.example.com" not in out[3]


def test_more_names_than_short_surrogates(spark, monkeypatch):
    # Two syllables only, so that short names run out.
    monkeypatch.setattr(surrogates, "CONSONANTS", "b" * 16)
    monkeypatch.setattr(surrogates, "VOWELS", "ae" * 8)
    entities = spark.createDataFrame([("family", "latin", f"Name{i}") for i in range(60)], "kind string, traits string, original string")
    drawn = [r.surrogate for r in assign_surrogates(entities, "k").collect()]
    assert len(set(drawn)) == 60


def test_colliding_surrogates_are_drawn_again(spark, monkeypatch):
    # Only twenty surrogates for eight numbers, half of them real ones.
    monkeypatch.setattr(surrogates, "_surrogate", lambda key: (F.abs(F.xxhash64("original", "attempt")) % 20).cast("string"))
    entities = spark.createDataFrame([("phone", "", str(i)) for i in range(8)] * 2, "kind string, traits string, original string")
    drawn = [r.surrogate for r in assign_surrogates(entities, "k").collect()]
    assert len(drawn) == len(set(drawn)) == 8 and not set(drawn) & {str(i) for i in range(8)}


def test_documents(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    texts = {r.doc_id: r.text for r in docs.collect()}
    java = docs.select("doc_id", F.regexp_extract_all("text", F.lit(ANY), 0).alias("found")).collect()
    private = {v for r in java for v in r.found or []}
    rows = replace_personal_data(docs, "k").collect()
    assert len(rows) == len(texts) and private
    for r in rows:
        assert not r.text or not any(v in r.text for v in private)
        assert r.n_entities or r.text == texts[r.doc_id]
