import re

from nestflow.llm.surrogates import assign_surrogates, replace_personal_data
from nestflow.session import new_work_dir

# All persons, numbers and credentials here are made up for the test.
ROWS = [
    (1, "Mail anna.b@corp.example.com or ANNA.B@corp.example.com. Call +1 (743) 555-3824 / +1 743 555 3824!"),
    (2, "Dear Mrs. Anna Smith, Mr SMITH and Herr Müller; Госпожа Анна Иванова. Host 10.1.2.3."),
    (3, "Card 4041 8949 7460 8795, again 4041894974608795; password=e3b3ed3cc8548923d6"),
    (4, "Version 12.5 of 2024-01-01 has 3 parts."),
    (5, None),
    (6, ""),
    (None, "bob@x.example.org"),
    (7, "bob@x.example.org"),
    (7, "bob@x.example.org"),
]


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def test_surrogates_keep_type_and_coreference(spark):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in ROWS], "doc_id long, text string, _new string")
    out = replace_personal_data(docs, "key")
    assert out.columns == docs.columns
    rows = out.collect()
    assert len(rows) == len(ROWS) and all(r["_new"] == "kept" for r in rows)
    text = {r.doc_id: r.text for r in rows}
    assert (text[4], text[5], text[6]) == (ROWS[3][1], None, "")

    mail, again, phone, same = re.fullmatch(r"Mail (\S+) or (\S+)\. Call \+1 (\(\d{3}\) \d{3}-\d{4}) / \+1 (\d{3} \d{3} \d{4})!", text[1]).groups()
    assert mail.lower() == again.lower() != "anna.b@corp.example.com" and re.fullmatch(r"[a-z]{4}\.[a-z]@\S+\.com", mail)
    assert re.sub(r"\D", "", phone) == re.sub(r"\D", "", same) != "7435553824"

    name = r"Dear Mrs\. (\w+) (\w+), Mr (\w+) and Herr (\w+); Госпожа ([А-Яа-я]+) ([А-Яа-я]+)\. Host (\d+\.\d+\.\d+\.\d+)\."
    given, family, capitals, other, *_ = re.fullmatch(name, text[2]).groups()
    assert family.upper() == capitals and other != family and given not in ("Anna", family)
    assert given.endswith(("na", "lia", "ra", "sa", "ette"))

    card, plain, secret = re.fullmatch(r"Card ([\d ]{19}), again (\d{16}); password=([0-9a-f]{18})", text[3]).groups()
    assert card.replace(" ", "") == plain and plain[0] == "4" and luhn(plain) and secret != "e3b3ed3cc8548923d6"
    assert text[None] == text[7] != "bob@x.example.org"


def test_secrets_are_replaced_to_their_end(spark):
    # Made-up credentials: a long signed token, and a password that holds an @.
    token, password = "eyJh." + "Zx9_q-Lk" * 60 + ".end7", "pa55@Wörd!x"
    docs = spark.createDataFrame([(1, f"token={token} password: {password} end")], "doc_id long, text string")
    new_token, new_password = re.fullmatch(r"token=(\S+) password: (\S+) end", replace_personal_data(docs, "key").first().text).groups()
    assert len(new_token) == len(token) and len(new_password) == len(password)
    assert not any(token[i : i + 8] in new_token for i in range(len(token) - 7))
    assert new_password[:4] != "pa55" and "rd!x" not in new_password


def test_whole_names_and_their_later_mentions(spark):
    # Persons, numbers and addresses are made up for the test.
    texts = {
        1: "Mr John Paul Smith's car. John Smith, SMITH and Smith's smithy; Mrs J. Doe-Roe met Doe-Roe. A Smithson.",
        2: "Smith had no title here.",
        3: "Cards 2221 0000 0000 0009, 20240101123045; call 555.123.4567 or 555-123-4567.",
        4: "From 2001:db9::1 and 2001:0DB9:0:0:0:0:0:1 at 12:34:56, x[1::2].",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    text = {r.doc_id: r.text for r in replace_personal_data(docs, "key").collect()}
    names = r"Mr (\w+) (\w+) (\w+)'s car\. (\w+) (\w+), (\w+) and (\w+)'s smithy; Mrs J\. (\w+) met (\w+)\. A Smithson\."
    john, paul, smith, john2, smith2, capitals, smith3, doe, doe2 = re.fullmatch(names, text[1]).groups()
    assert not {john, paul, smith, doe} & {"John", "Paul", "Smith", "Doe"} and len({john, paul, smith, doe}) == 4
    assert (john2, smith2, smith3, capitals, doe2) == (john, smith, smith, smith.upper(), doe)
    assert text[2] == texts[2]
    card, dots, dashes = re.fullmatch(r"Cards (2[2-7]\d\d \d{4} \d{4} \d{4}), 20240101123045; call (\d{3}\.\d{3}\.\d{4}) or (\S+)\.", text[3]).groups()
    assert luhn(card.replace(" ", "")) and card != "2221 0000 0000 0009" and dots.replace(".", "-") == dashes != "555-123-4567"
    first, second = re.fullmatch(r"From (2001:0db8:\S+) and (\S+) at 12:34:56, x\[1::2\]\.", text[4]).groups()
    assert first == second


def test_other_keys_give_other_surrogates(spark):
    docs = spark.createDataFrame(ROWS[:1], "doc_id long, text string")
    first, second, third = (replace_personal_data(docs, key).first().text for key in ("a", "a", "b"))
    assert first == second != third


def test_collisions_draw_again(spark):
    # So few letters and names that many first draws collide.
    values = [("secret", chr(103 + i)) for i in range(8)] + [("given_f", f"name{i}") for i in range(600)]
    table = spark.createDataFrame(values, "kind string, value string")
    rows = assign_surrogates(table, "key", new_work_dir(spark, "test")).collect()
    assert len(rows) == len(values)
    assert len({(r.kind, r.surrogate.lower()) for r in rows}) == len(values)
    assert not {(r.kind, r.surrogate) for r in rows} & set(values)


def test_surrogates_never_run_out(spark):
    # Made-up addresses that use up all of their shape, and a masked password that has only one.
    values = [("email", f"{i:02d}@corp.example.com") for i in range(100)] + [("email", f"{chr(97 + i)}@x.example.org") for i in range(26)]
    values.append(("secret", "********"))
    table = spark.createDataFrame(values, "kind string, value string")
    rows = assign_surrogates(table, "key", new_work_dir(spark, "test")).collect()
    assert len(rows) == len({r.surrogate for r in rows}) == len(values)
    assert not {r.surrogate for r in rows} & {v for _, v in values}


def test_empty_table(spark):
    assert replace_personal_data(spark.createDataFrame([], "doc_id long, text string"), "key").count() == 0
