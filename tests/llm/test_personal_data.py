import re

from boardtrend.llm.personal_data import find_personal_data, sanitise

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
MADE_UP = [  # invented addresses and numbers
    "é write to ann.b@mail.test, ann@x.test_d@y.test or @z.test a@b", "1.2.3.4.5.6.7.8 300.1.1.1 01.002.3.255 9.9.9", "7.7.7.7@mail.test",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 5500005555555559 end", "+1 (555) 010-9999 +49.30.123456 +1 2 +123456789012345678", "\u0001+44 20 7946 0958\u0001 x@y.test\u0001",
    "12 34 56 " * 300, "a" * 3000 + "@" + "b." * 500 + "c", "1" * 20000, "", None, "+" * 500 + "1" * 40,
]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    spans = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            good = {"email": True, "ip": all(int(p) <= 255 for p in match[0].split(".")) if kind == "ip" else 0,
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                spans.append((match.start(), order, match.end()))
    return sorted(spans)


def test_entities_equal_plain_patterns(spark, documents):
    docs = spark.createDataFrame([(10_000 + i, text) for i, text in enumerate(MADE_UP)], "doc_id long, text string").union(documents.select("doc_id", "text"))
    texts = {row["doc_id"]: row["text"] for row in docs.collect()}
    found = {row["doc_id"]: [(e["start"], e["kind"], e["end"]) for e in row["entities"]] for row in find_personal_data(docs).collect()}
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        assert found[doc_id] == expected(text), text[:200]
    assert sum(map(len, found.values())) > 20


def test_words_that_reveal_an_entity(spark):
    """Made-up people: only "Quimby" always comes with the same address."""
    rows = [(i, f"number {i}: please write Quimby at q@mail.test today") for i in range(5)]
    rows += [(10 + i, f"please write today to someone number {i}") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row["doc_id"]: row for row in find_personal_data(docs).collect()}
    assert [(t["start"], t["end"]) for t in found[0]["terms"]] == [(23, 29)]
    assert not found[10]["terms"]
    assert {row["doc_id"]: row["text"] for row in sanitise(docs).collect()}[2] == "number 2: please write  at [email] today"


def test_words_that_reveal_an_entity_of_few_texts(spark):
    """Made-up people, each with an address in one or two texts: at the edge of a text, far from the address, or with a short name."""
    far = "please write to someone today " * 10
    rows = [
        (0, f"Quimby {far}q@mail.test"), (1, f"o@mail.test, {far}Orr"), (2, f"Zelda z@mail.test {far}"), (3, f"{far} z@mail.test zelda"),
        (4, f"Marge m@mail.test {far}"), (5, f"Marge {far}"), (6, "v@mail.test Vance"), (7, "w@mail.test Vance"),
    ]
    rows += [(10 + i, far + "mail test") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = dict(rows)
    found = {row["doc_id"]: [texts[row["doc_id"]][t["start"] : t["end"]] for t in row["terms"]] for row in find_personal_data(docs).collect()}
    assert {doc_id: terms for doc_id, terms in found.items() if terms} == {0: ["Quimby"], 1: ["Orr"], 2: ["Zelda"], 3: ["zelda"]}


def test_names_are_found_and_rare_words_are_left(spark):
    """Made-up people: each has a name, an address and one or two texts, in which other words are new too."""
    rare = ["photo", "carbo", "hydro", "thermo", "electro", "micro"]
    people = [(f"{a}{b}".capitalize(), f"p{i}@mail.test") for i, (a, b) in enumerate((a, b) for a in ("quim", "zel", "ors", "vanc") for b in ("by", "da", "ley", "ett"))]
    rows, names = [], {}
    for i, (name, address) in enumerate(people):
        for text in range(1 + i % 2):
            doc_id = 10 * i + text
            word = f"{rare[i % 6]}{'synthesis' if text else 'lysis'}{chr(97 + i)}"
            rows.append((doc_id, f"please write to {name} about {word} at {address} today"))
            names[doc_id] = name
    rows += [(1000 + i, "please write to someone about something at noon today") for i in range(60)]
    rows += [(2000 + i, "copies of one text with catalysis and k@mail.test") for i in range(30)]
    texts = dict(rows)
    found = {(row["doc_id"], texts[row["doc_id"]][t["start"] : t["end"]])
             for row in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect() for t in row["terms"]}
    assert found == set(names.items())


def test_odd_tables(odd_docs, no_docs):
    assert find_personal_data(odd_docs).count() == odd_docs.count()
    assert sanitise(odd_docs).count() == odd_docs.count()
    assert find_personal_data(no_docs).count() == 0
