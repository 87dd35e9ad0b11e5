"""Surrogates: whole replacement, consistency, distinctness.  All entities are made up for the test."""

import re

from pyspark.sql import functions as F

from pricelake.llm.decontamination import drop_contaminated
from pricelake.llm.simhash import drop_near_duplicates
from pricelake.llm.surrogates import replace_entities

TEXTS = {
    1: "Write to Anna.Berg@mail.example.com or +1 (656) 555-6510 today.",
    2: "anna.berg@mail.example.com, 656-555-6510; card 4330 7686 7725 0263 and 4330768677250263",
    3: 'Host 10.20.30.40 token = "de5c6354315f8703294de05ec3f06062503f34f4" end',
    4: "password=Ab12Cd34Ef56Gh78 Mrs. Petrova met Mr Petrov. Г-жа Иванова",
    5: "Nothing here: 3 of 12 words, version 1.2.3, year 2024.",
    6: None, 7: "", 8: "Write to Anna.Berg@mail.example.com or +1 (656) 555-6510 today.",
}


def test_entities_are_replaced_alike_everywhere(make_docs):
    docs = make_docs(list(TEXTS.items()))
    got = {r["doc_id"]: r for r in replace_entities(docs, "secret").collect()}
    text = {i: r["text"] for i, r in got.items()}
    assert {i: r["n_entities"] for i, r in got.items()} == {1: 2, 2: 4, 3: 2, 4: 4, 5: 0, 6: 0, 7: 0, 8: 2}
    assert all(text[i] == TEXTS[i] for i in (5, 6, 7)) and text[8] == text[1] != TEXTS[1]
    one = re.fullmatch(r"Write to ([A-Z][a-z]{3}\.[A-Z][a-z]{3}@[a-z]+\.[a-z]+\.com) or (\+1 \(\d{3}\) \d{3}-\d{4}) today\.", text[1])
    two = re.fullmatch(r"(\S+), (\d{3}-\d{3}-\d{4}); card ([\d ]{19}) and (\d{16})", text[2])
    digits = lambda s: re.sub(r"\D", "", s)
    assert one[1].lower() == two[1] and digits(one[2])[1:] == digits(two[2]) and digits(two[3]) == two[4] != "4330768677250263"
    luhn = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(two[4]))
    assert luhn % 10 == 0
    assert re.fullmatch(r'Host (\d{1,3}\.){3}\d{1,3} token = "[0-9a-f]{40}" end', text[3]) and "10.20.30.40" not in text[3]
    four = re.fullmatch(r"password=[A-Za-z0-9]{16} Mrs\. ([A-Z][a-z]+va) met Mr ([A-Z][a-z]+ov)\. Г-жа ([А-Я][а-я]+ва)", text[4])
    assert four and "Petrov" not in text[4] and "Иванова" not in text[4]
    assert replace_entities(docs, "secret").columns == [*docs.columns, "n_entities"]
    assert replace_entities(docs, "other").where("doc_id = 1").first()["text"] != text[1]


def test_distinct_entities_stay_distinct(make_docs):
    # Titles with short names leave few surrogates, so first draws collide.
    names = [a + b + "en" for a in "BCDFGHJKLM" for b in "aeio"]
    docs = make_docs([(i, f"Frau {n} war da") for i, n in enumerate(names)])
    found = {r["text"].split()[1] for r in replace_entities(docs, "k").collect()}
    assert len(found) == len(names)
    assert replace_entities(docs.where(F.lit(False)), "k").count() == 0


def test_no_entity_is_left_when_short_forms_run_out(make_docs):
    # Every name blocks a surrogate of the others; Greek letters have no kind of their own.
    names = [a + "ee" for a in "BCDFGHJKLMNPQRSTVWXYZ"] + ["Li", "Wu", "Ng", "Νικολάου"]
    docs = make_docs([(i, f"Dr {n} was here") for i, n in enumerate(names)])
    found = [r["text"].split()[1] for r in replace_entities(docs, "k").collect()]
    assert len(set(found)) == len(names) and not set(found) & set(names)
    assert not any(n in f for n in names for f in found if len(n) > 3)


def test_formats_of_other_countries_and_short_passwords(make_docs):
    # All numbers and passwords are made up for the test.
    private = ["+49 171 2345678", "0171 2345678", "+33 6 12 34 56 78", "06 12 34 56 78", "+34 612 345 678", "+44 20 7946 0958",
               "5551234567", "3782 822463 10005", "378282246310005", "hunter2", "p@ss1", "Sommer"]
    keys = {"hunter2": "password=", "p@ss1": '"password": "', "Sommer": "Passwort: "}
    clean = ["on 01-02-2024 10:30, 2024-01-02", "time 1700000000", "3 000 000 or 612 345 people", "+12.5 % of 0.5551234567",
             "ISBN 978-3-16-148410-0", "the key: a word", "password=null", "356938035643809 pieces"]
    docs = make_docs(list(enumerate([f'call {keys.get(p, "")}{p}" now' for p in private] + clean)))
    got = {r["doc_id"]: r for r in replace_entities(docs, "k").collect()}
    for i, p in enumerate(private):
        assert got[i]["n_entities"] == 1 and p not in got[i]["text"], (p, got[i]["text"])
    assert [got[len(private) + i]["text"] for i in range(len(clean))] == clean
    digits = [re.sub(r"\D", "", got[i]["text"]) for i in range(9)]
    assert digits[0][:2] == "49" and digits[0][2:] == digits[1][1:] and digits[2][2:] == digits[3][1:] and digits[7] == digits[8]
    assert sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[7][::-1])) % 10 == 0


def test_a_person_keeps_one_name_without_the_title(make_docs):
    docs = make_docs([
        (1, "Mrs Anna Berg came. Anna Berg said so, Berg left in Berg's car; Anna Berg@mail.example.com. Bergen stays."),
        (2, "Berg and Bergen are no names here."), (3, "Dr. J. O'Hara-Lind met Herr von Berg; O'Hara-Lind paid. password=Lind"),
    ])
    got = {r["doc_id"]: r for r in replace_entities(docs, "k").collect()}
    one = re.fullmatch(r"Mrs (\w+) (\w+) came\. (\w+) (\w+) said so, (\w+) left in (\w+)'s car; (\w+) (\w+)@\w+\.\w+\.com\. Bergen stays\.", got[1]["text"])
    assert one[1] == one[3] == one[7] != "Anna" and one[2] == one[4] == one[5] == one[6] != "Berg" != one[8]
    assert "example" not in got[1]["text"] and got[1]["n_entities"] == 6
    assert got[2]["text"] == "Berg and Bergen are no names here."
    three = re.fullmatch(r"Dr\. J\. (\S+) met Herr von (\w+); (\S+) paid\. password=(\w+)", got[3]["text"])
    assert three[1] == three[3] != "O'Hara-Lind" and three[2] == one[2] and three[4] != "Lind"


def test_names_streets_and_birth_dates_without_titles(make_docs):
    # The people and addresses are made up for the test.
    text = "Mr John Berg came; later John Smith phoned, Anna lives at 12 High Street, born 3 May 1980."
    others = ["Geboren am 13.05.1980 in der Lindenstraße 5", "née le 1980-05-13, 5 rue Victor Hugo", "calle de Alcalá 14"]
    clean = ["On 3 May 1980 we sold 12 High chairs", "Paulus and Johnson", "card 4330768677250264"]
    got = {r["doc_id"]: r["text"] for r in replace_entities(make_docs(list(enumerate([text, *others, *clean]))), "k").collect()}
    one = re.fullmatch(r"Mr (\w+) (\w+) came; later (\w+) (\w+) phoned, (\w+) lives at (\d\d) (\w+) Street, born (\d) May 19(\d\d)\.", got[0])
    assert one[1] == one[3] and not {"John", "Berg", "Smith", "Anna", "12", "High", "80"} & set(one.groups())
    assert re.fullmatch(r"Geboren am 1\d\.05\.19\d\d in der [A-Z]\w+straße 5", got[1]) and "1980" not in got[1] and "Linden" not in got[1]
    assert re.fullmatch(r"née le 19\d\d-05-1\d, 5 rue [A-Z]\w+ [A-Z]\w+", got[2]) and "1980" not in got[2] and "Hugo" not in got[2]
    assert re.fullmatch(r"calle de [A-Z]\w+ 14", got[3]) and "Alcal" not in got[3]
    assert [got[i] for i in (4, 5, 6)] == clean


def test_entities_of_any_length_are_replaced_whole(make_docs):
    # All made up for the test; each once overran the pattern matcher or a length limit.
    long = 100_000
    texts = {
        1: "to a@" + "b." * long + "com now", 2: "to " + "x" * 70 + "@mail.example.com now", 3: "password=" + "Ab1" * 70 + "! now",
        4: 'password: "' + "q w" * long + '" now', 5: "Dr " + "A. " * long + "Berg now", 6: "Dr Berg" + "-Lind" * long + " now",
        7: "Mr Berg " * 2 + "Berg " * long + "now",
    }
    got = {r["doc_id"]: r["text"] for r in replace_entities(make_docs(list(texts.items())), "k").collect()}
    for i, t in texts.items():
        assert len(got[i]) == len(t) and got[i].endswith(" now"), i
    assert not re.search("b[.]b[.]b[.]b", got[1]) and "xxxx" not in got[2] and "Ab1Ab1" not in got[3] and "q wq w" not in got[4]
    assert "Berg" not in got[5] + got[7] and not re.match("Dr Berg|.*Lind-Lind", got[6])


def test_columns_of_the_user_stay(spark):
    docs = spark.createDataFrame([(1, "call 555-123-4567", "mine", 5)], "doc_id long, text string, _own0 string, _K1 int")
    row = replace_entities(docs, "k", count_col=None).first()
    assert row.asDict().keys() == {"doc_id", "text", "_own0", "_K1"} and (row["_own0"], row["_K1"]) == ("mine", 5)
    assert drop_contaminated(docs.withColumnRenamed("_K1", "_bad"), docs.selectExpr("'a' item_id", "text")).collect() == []
    assert drop_near_duplicates(docs.union(docs.selectExpr("2L", "text", "_own0", "_K1"))).count() == 1
