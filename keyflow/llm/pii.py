"""Personal data replaced by surrogates, with DataFrame functions only.

Every detected entity gets a keyed surrogate of its own kind: digits stay
digits, letters stay letters of their script and case, vowels stay vowels, and
separators, country codes and field names stay.  One entity has one surrogate
in the whole corpus, however it is written, and two entities never share one.

People are found after a title, and their last names wherever the same text repeats them.
Names that no title introduces, and numbers in other national forms than those below, stay.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.columns import let
from keyflow.llm.tables import read, stored

KEY_SETTING = "spark.keyflow.surrogateKey"
ROUNDS = 12  # of drawing again before a format counts as too small

# Kind: (pattern of the entity, pattern of its start that stays as it is).
# Repetitions are bounded or possessive, so that long texts cost linear time.
KINDS = {
    "email": (r"(?<![\w.%+-])[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}\b", r"^$"),
    "secret": (
        r"(?i:\b(?:password|passwd|pwd|secret|token|api[_-]?key)[ \t]{0,4}[=:][ \t]{0,4}[\"']?)[A-Za-z0-9+/_-]{8,512}+",
        r"(?i)^[a-z_-]+[ \t]*[=:][ \t]*[\"']?",
    ),
    "access_key": (r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b", r"^.{4}"),
    "ip": (r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)", r"^$"),
    "iban": (r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b", r"^.{2}"),
    "phone": (
        r"(?:(?<!\w)\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})|(?<!\w)\(\d{3}\)|\b\d{3}(?=[.-]\d{3}[.-]))(?:[ .-]?\d{2,4}){2,4}\b"
        r"|(?<![\w.,+-])(?:0\d(?:[ .-]\d{2}){4}|0\d{2,4}[ /-]\d{5,8}|[2-9]\d{2} \d{3} \d{4})(?![\w-]|[.,]\d)",
        r"^\+\d{1,3}(?=[ .(-])",
    ),
    "ssn": (r"\b\d{3}-\d{2}-\d{4}\b", r"^$"),
    "card": (r"(?<![\d.-])(?:\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}|3\d{3}[ -]?\d{6}[ -]?\d{5})(?![\d-])", r"^\d"),
    "person": (
        r"(?<!\w)(?:Mr|Mrs|Ms|Miss|Dr|Prof|Professor|Herr|Frau|Monsieur|Madame|Señora?|Господин|Госпожа|Κύριος|Κυρία)\.? "
        r"[\p{IsLatin}\p{IsCyrillic}\p{IsGreek}&&\p{Lu}]\p{L}{1,40}+(?: \p{Lu}\p{L}{1,40}+){0,2}",
        r"^\p{L}+\.? ",
    ),
}
ENTITY = "|".join(f"(?:{pattern})" for pattern, _ in KINDS.values())
FEMALE = r"^(?:Mrs|Ms|Miss|Frau|Madame|Señora|Госпожа|Κυρία)\b"
# Given names by (script, female).
GIVEN_NAMES = {
    ("Latin", False): ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Jonas", "Leon", "Martin", "Oscar", "Paul"],
    ("Latin", True): ["Alice", "Clara", "Diana", "Emma", "Eva", "Helena", "Julia", "Laura", "Maria", "Nora", "Rosa", "Sara"],
    ("Cyrillic", False): ["Андрей", "Борис", "Виктор", "Иван", "Павел", "Сергей"],
    ("Cyrillic", True): ["Анна", "Вера", "Елена", "Ирина", "Мария", "Ольга"],
    ("Greek", False): ["Γιώργος", "Δημήτρης", "Κώστας", "Νίκος"],
    ("Greek", True): ["Άννα", "Ελένη", "Μαρία", "Σοφία"],
}
# A character is replaced by one of its own group.
ALPHABETS = [
    "0123456789", "aeiou", "AEIOU", "bcdfghjklmnpqrstvwxyz", "BCDFGHJKLMNPQRSTVWXYZ",
    "áâàäéêèëíîìïóôòöúûùü", "ÁÂÀÄÉÊÈËÍÎÌÏÓÔÒÖÚÛÙÜ", "ßçñ", "ÇÑ",
    "аеиоуыэюя", "АЕИОУЭЮЯ", "бвгджзклмнпрстфхцчшщ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
    "αεηιουω", "ΑΕΗΙΟΥΩ", "βγδζθκλμνξπρστφχψ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ", "άέήίόύώ", "ΆΈΉΊΌΎΏ",
]


def _draw(stream: Column, i: Column) -> Column:
    """The ``i``-th number (0 to 65,535) of a stream of hexadecimal digits."""
    return F.conv(F.substring(stream, F.pmod(i, F.lit(32)) * 4 + 1, F.lit(4)), 16, 10).cast("int")


def _stream(seed: Column, word: Column) -> Column:
    return F.sha2(F.concat_ws("\x1f", seed, word), 512)


def _shift(text: Column, seed: Column, hexadecimal: Column) -> Column:
    """Each letter and digit moved on within its own group, by a keyed amount that depends on those before it."""

    def new(char: Column, i: Column) -> Column:
        before = F.lower(F.regexp_replace(F.substring(text, F.lit(1), i), r"[^\p{L}\p{N}]", ""))

        def moved(by: Column) -> Column:
            place = lambda group: F.substring(F.lit(group), (F.instr(F.lit(group), char) - 1 + by) % len(group) + 1, F.lit(1))
            out = F.when(char == "", "").when(hexadecimal & char.between("a", "f"), place("abcdef"))
            for group in ALPHABETS:
                out = out.when(F.contains(F.lit(group), char), place(group))
            return out.otherwise(char)

        return let(_draw(_stream(seed, before), F.lit(0)), moved)

    return F.array_join(F.transform(F.split(text, ""), new), "")


def _respell(text: Column, seed: Column, hexadecimal: Column) -> Column:
    """``text`` with every letter and digit replaced by one of its own group.

    Shifting forwards and then backwards permutes the texts of a format, so
    different texts stay different.  Separators and case make no difference.
    """
    again = F.concat(seed, F.lit("-"))
    return let(_shift(text, seed, hexadecimal), lambda once: F.reverse(let(F.reverse(once), lambda back: _shift(back, again, hexadecimal))))


def text_format(text: Column) -> Column:
    """What stays the same in a respelled text: each letter and digit as the first one of its group."""
    groups = F.translate(text, "".join(ALPHABETS), "".join(group[0] * len(group) for group in ALPHABETS))
    return F.regexp_replace(groups, r"[^\p{L}\p{N}]", "")


def _new_name(names: Column, female: Column, seed: Column, attempt: Column) -> Column:
    """Given names from the list of their gender and script, the last name respelled.

    Each word is drawn by itself, so a person's last name alone gets the same
    surrogate; later attempts lengthen the last name, so there are always more.
    """
    words = F.split(names, " ")

    def new(word: Column, i: Column) -> Column:
        stream = _stream(seed, F.lower(word))
        given = F.lit(None).cast("string")
        for (script, is_female), listed in GIVEN_NAMES.items():
            chosen = F.element_at(F.array(*map(F.lit, listed)), _draw(stream, F.lit(0)) % len(listed) + 1)
            given = F.when(word.rlike(rf"^\p{{Is{script}}}") & (female == is_female), chosen).otherwise(given)
        longer = F.concat(word, F.repeat(F.lower(F.right(word, F.lit(1))), attempt))
        last = let(longer, lambda word: _respell(word, seed, F.lit(False)))
        return F.when(i < F.size(words) - 1, given).otherwise(last)

    return F.array_join(F.transform(words, new), " ")


def entity_kind(entity: Column) -> Column:
    kind = F.lit(None).cast("string")
    for name, (pattern, _) in reversed(KINDS.items()):
        kind = F.when(entity.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def _kept_start(entity: Column, kind: Column) -> Column:
    start = F.lit("")
    for name, (_, pattern) in KINDS.items():
        start = F.when(kind == name, F.regexp_extract(entity, pattern, 0)).otherwise(start)
    return start


def surrogate(entity: Column, kind: Column, key: str, attempt: Column) -> Column:
    """The replacement of one entity; another ``attempt`` gives another one."""
    seed = F.concat_ws("\x1f", F.lit(key), attempt.cast("string"))
    start = _kept_start(entity, kind)
    octets = F.array_join(
        F.transform(F.split(entity, r"\."), lambda _, i: (_draw(_stream(seed, entity), i) % 254 + 1).cast("string")), "."
    )
    top_level = F.regexp_extract(entity, r"\.[A-Za-z]+$", 0)
    mailbox = F.regexp_replace(entity, r"\.[A-Za-z]+$", "")

    def other(rest: Column) -> Column:
        return _respell(rest, seed, rest.rlike("^[0-9a-f]+$"))

    rest = F.substring(entity, F.length(start) + 1, F.length(entity))
    return (
        F.when(kind == "ip", octets).when(kind == "email", F.concat(let(mailbox, other), top_level))
        .when(kind == "person", F.concat(start, _new_name(rest, entity.rlike(FEMALE), seed, attempt)))
        .otherwise(F.concat(start, let(rest, other)))
    )


def canonical(entity: Column, kind: Column) -> Column:
    """One spelling for all ways to write an entity: no case, no separators in numbers, no field name."""
    rest = F.substring(entity, F.length(_kept_start(entity, kind)) + 1, F.length(entity))
    return (
        F.when(kind.isin("phone", "card", "iban", "ssn"), F.regexp_replace(F.lower(entity), "[^0-9a-z]", ""))
        .when(kind == "secret", rest).otherwise(F.lower(entity))
    )


def surrogates(spark: SparkSession, entities: DataFrame, key: str) -> DataFrame:
    """(entity, surrogate) for distinct ``entities`` (entity), free of collisions.

    A surrogate that equals a real entity, or that another entity has too, is
    drawn again for all but one of those entities, until none is left.  Where that
    does not end in ROUNDS rounds, a format has hardly more values than real
    entities: its entities then swap values among all of the format, which keeps
    them distinct, though a new value may be another one's real value.
    """
    kind = entity_kind(F.col("entity"))
    forms = entities.select("entity", kind.alias("kind")).withColumn("real", canonical(F.col("entity"), F.col("kind")))
    drawn = lambda df: df.withColumn("surrogate", surrogate(F.col("entity"), F.col("kind"), key, F.col("attempt")))
    named = stored(spark, drawn(forms.withColumn("attempt", F.lit(0))), "surrogates")
    real = named.select(F.col("real").alias("new")).distinct()
    attempts = 0
    while True:
        each = named.groupBy("kind", "real").agg(F.min("surrogate").alias("surrogate"), F.first("attempt").alias("attempt"))
        each = each.withColumn("new", canonical(F.col("surrogate"), F.col("kind")))
        owner = each.groupBy("new").agg(F.min("real").alias("owner"), F.count("*").alias("n")).where("n > 1").drop("n")
        shared = each.join(owner, "new").where("real <> owner").select("kind", "real")
        clash = stored(spark, shared.union(each.join(real, "new", "left_semi").select("kind", "real")).distinct(), "clashes")
        if clash.isEmpty():
            return named.select("entity", "surrogate")
        attempts += 1
        if attempts > ROUNDS:
            full = clash.select("kind", text_format(F.col("real")).alias("format")).distinct().withColumn("full", F.lit(True))
            placed = named.withColumn("format", text_format(F.col("real"))).join(full, ["kind", "format"], "left")
            return stored(spark, drawn(placed.withColumn("attempt", F.when(F.col("full"), -1).otherwise(F.col("attempt")))), "surrogates").select("entity", "surrogate")
        again = named.join(clash.withColumn("clash", F.lit(True)), ["kind", "real"], "left")
        named = stored(spark, drawn(again.withColumn("attempt", F.col("attempt") + F.col("clash").isNotNull().cast("int"))).drop("clash"), "surrogates")


def surrogate_key(spark: SparkSession) -> str:
    """The secret behind the surrogates, from KEY_SETTING; without it every job draws its own.

    Who knows the key can find the real values, so it belongs in no code.
    """
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16)


def _last_name(person: Column) -> Column:
    return F.regexp_extract(person, r"(\p{L}+)$", 1)


def _rename(text: Column, people: Column) -> Column:
    """``text`` with every last name of ``people`` (real, new) replaced, where it stands alone."""
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(F.transform(people, lambda p: p["real"]), "|"), F.lit(r")(?!\p{L})"))

    def renamed(found: Column) -> Column:
        new = lambda name: F.get(F.filter(people, lambda p: p["real"] == name), F.lit(0))["new"]
        between = F.split(text, pattern, -1)
        return F.array_join(F.transform(between, lambda part, i: F.concat(part, F.coalesce(new(F.get(found, i)), F.lit("")))), "")

    return let(F.regexp_extract_all(text, pattern, F.lit(0)), renamed)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; other columns stay.

    NULL texts stay NULL, texts without entities stay as they are, and repeated
    rows stay repeated.
    """
    spark = docs.sparkSession
    found = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    texts = docs.where("text IS NOT NULL").select(F.xxhash64("text").alias("_keyflow_text"), F.posexplode(found).alias("at", "entity"))
    mentions = stored(spark, texts.groupBy("_keyflow_text", "at").agg(F.min("entity").alias("entity")), "mentions")
    names = surrogates(spark, mentions.select("entity").distinct(), key)
    person = F.when(
        entity_kind(F.col("entity")) == "person", F.struct(_last_name(F.col("entity")).alias("real"), _last_name(F.col("surrogate")).alias("new"))
    )
    # Written first, so that the join below can split a text with very many copies over tasks.
    ordered = stored(
        spark,
        mentions.join(names.withColumn("person", person), "entity").groupBy("_keyflow_text").agg(
            F.array_sort(F.collect_list(F.struct("at", "surrogate"))).alias("_keyflow_new"), F.collect_set("person").alias("_keyflow_people")
        ),
        "replacements",
    )

    def filled(people: Column | None) -> Column:
        whole = (lambda part: part) if people is None else (lambda part: _rename(part, people))
        new = lambda i: F.coalesce(F.get(F.col("_keyflow_new.surrogate"), i), F.lit(""))
        return F.array_join(F.transform(F.split("text", ENTITY, -1), lambda part, i: F.concat(whole(part), new(i))), "")

    text = (
        F.when(F.col("_keyflow_new").isNull(), F.col("text")).when(F.size("_keyflow_people") == 0, filled(None))
        .otherwise(filled(F.col("_keyflow_people")))
    )
    # The same join at every size: a small table of replacements is not worth another plan.
    return (
        docs.withColumn("_keyflow_text", F.xxhash64("text")).join(ordered.hint("merge"), "_keyflow_text", "left")
        .withColumn("text", text).select(docs.columns)
    )


def documents_without_pii(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with surrogates for its personal data: (doc_id, text)."""
    return pseudonymize(read(spark, base_dir, "documents").select("doc_id", "text"), surrogate_key(spark))
