"""Detection and removal of personal data, and of the words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
Masking them is not enough where a word of the same text occurs with hardly
anyone else: how often words and entities occur together in the corpus says how
many bits of an entity's information a word reveals.  Words that leave too
little open are removed too.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardtrend.llm.tables import read_table, stored

# Possessive and guarded forms match what the plain ones do, without stepping
# back over long runs: a match can only begin where a run of its characters
# does, or where the last match ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
MARK = "\u0001"
TERM = r"\p{L}[\p{L}\p{M}]*+"
NAMING = r"^(?:\P{Ll}|.{4})"  # short words are removed only where they are written like names
OPEN_BITS = 1.0  # a word must leave at least so much of an entity's information open


def find_all(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as structs of start, end and value, in code points."""
    parts = F.split(F.regexp_replace(F.translate(text, MARK, "\u0002"), pattern, f"{MARK}$0{MARK}"), MARK)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("ends"))
    ends = F.aggregate(
        parts, start,
        lambda seen, part: F.struct((seen["at"] + F.length(part)).alias("at"), F.array_append(seen["ends"], seen["at"] + F.length(part)).alias("ends")),
        lambda seen: seen["ends"],
    )
    cut = F.struct(parts.alias("parts"), ends.alias("ends"))
    return F.flatten(F.transform(F.array(cut), lambda c: F.transform(
        F.filter(F.sequence(F.lit(0), F.size(c["parts"]) - 1), lambda i: i % 2 == 1),
        lambda i: F.struct(
            F.get(c["ends"], i - 1).alias("start"), F.get(c["ends"], i).alias("end"), F.get(c["parts"], i).alias("value"),
        ),
    )))


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))).between(0, 3) & (F.lpad(F.ltrim(part, F.lit("0")), 3, "0") <= "255"))
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def base_entities(text: Column) -> Column:
    """Personal data that patterns find: structs by start, then kind as in KINDS."""
    found = [_entities(text, kind, order) for order, kind in enumerate(PATTERNS)]
    return F.array_sort(F.concat(*found))


def _entities(text: Column, kind: str, order: int) -> Column:
    matches = F.filter(find_all(text, PATTERNS[kind]), lambda match: _valid(kind, match["value"]))
    spans = F.transform(matches, lambda match: _span(match["start"], order, match["end"], match["value"]))
    needed = {"email": "@", "phone": "+"}.get(kind, "")  # a text without it is not searched
    return F.when(text.contains(needed) & text.rlike(PATTERNS[kind]), spans).otherwise(F.array())


def _span(start: Column, order: int, end: Column, value: Column) -> Column:
    return F.struct(start.alias("start"), F.lit(order).alias("kind"), end.alias("end"), value.alias("value"))


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def _written_words(text: Column) -> Column:
    """Different words of a text, and whether one is written like a name, with a capital."""
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)))
    return F.transform(words, lambda word: F.struct(F.lower(word).alias("term"), word.rlike(r"^\p{Lu}").alias("name")))


def _reveals(together: Column, documents: Column, texts: Column, name: Column) -> Column:
    """Whether a word leaves too little of an entity open: -log2 of the share of its documents that have the entity.

    Having met a word in few texts says little about where else it is used.  So one
    more text without the entity, with as many copies as the others have, is taken
    for granted, except for words that are always written like names.
    """
    unseen = F.when(name, 0).otherwise(together / texts)
    return -F.log2(together / (documents + unseen)) < OPEN_BITS


def revealing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Spans of the words that reveal an entity of the same text: text_key and terms, for texts that have any.

    ``found`` has text_key and entities of every row, and the text of those with
    entities.  A name that only one person's texts have reveals that person,
    however few they are; an ordinary word has to stand in several of them.
    """
    texts = stored(
        found.where(F.size("entities") > 0).groupBy("text_key")
        .agg(F.count("*").alias("copies"), F.first("entities").alias("entities"), F.first("text").alias("text")), "texts",
    )
    words = texts.select("text_key", "copies", F.inline(_written_words(F.col("text")))).groupBy("text_key", "copies", "term").agg(F.min("name").alias("name"))
    occurrences = docs.select(F.explode(_words(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("documents"))
    # A word whose documents mostly have no entity at all reveals none.
    near = words.groupBy("term").agg(F.sum("copies").alias("together"), F.count("*").alias("texts"), F.min("name").alias("name"))
    rare = near.join(occurrences, "term").where(_reveals(*map(F.col, ("together", "documents", "texts", "name")))).drop("together")
    rare = stored(words.drop("name").join(rare, "term"), "rare-words")
    alone = rare.where(_reveals(F.col("copies"), F.col("documents"), F.lit(1), F.col("name"))).select("text_key", "term")
    shared = _shared_terms(texts, rare.where("texts > 1"))
    terms = alone.union(shared).groupBy("text_key").agg(F.collect_set("term").alias("terms"))
    return texts.join(terms, "text_key").select("text_key", _places(F.col("text"), F.col("terms"), F.col("entities")).alias("terms")).where(F.size("terms") > 0)


def _shared_terms(texts: DataFrame, rare: DataFrame) -> DataFrame:
    """text_key and term where a word reveals an entity that several texts have.

    Entities of the same texts meet the same words, so they are counted as one.
    """
    entity = F.transform("entities", lambda e: F.concat_ws(":", e["kind"].cast("string"), F.lower(e["value"])))
    mentions = texts.select("text_key", F.explode(F.array_distinct(entity)).alias("entity"))
    same = [F.bit_xor(F.xxhash64(F.lit(seed), "text_key")).alias(f"same_{seed}") for seed in range(2)]
    groups = mentions.groupBy("entity").agg(F.count("*").alias("size"), *same).where("size > 1")
    group = ["size", "same_0", "same_1"]
    members = mentions.join(groups, "entity").select("text_key", *group).distinct()
    pairs = stored(rare.join(members, "text_key"), "word-pairs")
    together = pairs.groupBy(*group, "term").agg(
        F.sum("copies").alias("together"), F.first("documents").alias("documents"), F.count("*").alias("with_entity"), F.first("name").alias("name"))
    revealing = together.where(_reveals(*map(F.col, ("together", "documents", "with_entity", "name")))).select(*group, "term")
    return pairs.join(revealing, [*group, "term"]).select("text_key", "term")


def _places(text: Column, terms: Column, entities: Column) -> Column:
    """Spans of every occurrence of the terms outside the entities."""
    parts = F.split(F.regexp_replace(F.translate(text, MARK, "\u0002"), TERM, f"{MARK}$0{MARK}"), MARK)
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    begin = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(seen: Column, part: Column) -> Column:
        end = seen["at"] + F.length(part)
        inside = F.exists(entities, lambda e: (e["start"] < end) & (seen["at"] < e["end"]))
        spans = F.when(F.array_contains(terms, F.lower(part)) & part.rlike(NAMING) & ~inside, F.array_append(seen["spans"], _span(seen["at"], KINDS.index("term"), end, part)))
        return F.struct(end.alias("at"), F.coalesce(spans, seen["spans"]).alias("spans"))

    return F.aggregate(parts, begin, step, lambda seen: seen["spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data, and the words that reveal it, in every row of ``docs``.

    Returns doc_id, text_key (a digest of the text), entities and terms: arrays
    of structs with start, kind (its place in KINDS) and end.  Null text counts
    as empty.  Equal texts have equal spans.  Other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = texts.select("doc_id", F.md5("text").alias("text_key"), base_entities(F.col("text")).alias("entities"), "text")
    found = stored(found.withColumn("text", F.when(F.size("entities") > 0, F.col("text"))), "entities")
    none = F.array().cast(found.schema["entities"].dataType)
    return found.drop("text").join(revealing_terms(texts, found), "text_key", "left").withColumn("terms", F.coalesce("terms", none))


def sanitise(docs: DataFrame) -> DataFrame:
    """doc_id and text of every row, with entities generalised to their kind and revealing words removed."""
    spans = find_personal_data(docs).select("text_key", F.array_sort(F.concat("entities", "terms")).alias("spans")).dropDuplicates(["text_key"])
    masks = F.array(*[F.lit(f"[{kind}]") for kind in PATTERNS], F.lit(""))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.md5("text"))
    begin = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def mask(seen: Column, span: Column) -> Column:
        text = F.concat(seen["done"], F.substr(F.col("text"), seen["at"] + 1, span["start"] - seen["at"]), F.get(masks, span["kind"]))
        clear = span["start"] >= seen["at"]
        return F.struct(F.when(clear, text).otherwise(seen["done"]).alias("done"), F.greatest(seen["at"], span["end"]).alias("at"))

    clean = F.aggregate("spans", begin, mask, lambda seen: F.concat(seen["done"], F.substr(F.col("text"), seen["at"] + 1)))
    return texts.join(spans, "text_key").select("doc_id", clean.alias("text"))


def _count(order: int) -> Column:
    return F.size(F.filter("entities", lambda span: span["kind"] == order)).cast("long")


def documents_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in the whole ``documents`` table, by kind and as lists of spans."""
    found = find_personal_data(read_table(spark, base_dir, "documents"))
    counts = [_count(order).alias(f"n_{kind}") for order, kind in enumerate(PATTERNS)]
    everything = F.array_sort(F.concat("entities", "terms"))
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("entities")), 256).alias("base_sha256"), _listed(everything).alias("spans"))
