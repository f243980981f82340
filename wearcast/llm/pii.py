"""Personal data replaced by keyed surrogates.

Every detected entity gets a made-up value of the same kind and format: digits become
digits, letters letters of the same case, card numbers stay valid, names keep their
gender and script. The surrogate depends only on a secret key and the entity, so each
mention of an entity, however written, is replaced alike. Surrogates that meet, or that
equal an entity of the texts, are drawn again, so different entities stay different.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.llm.scratch import Scratch, small_side

EMAIL = r"(?<![\w.%+-])[\w.%+-]{1,64}+@[\w-]{1,63}(?:\.[\w-]{1,63}){1,8}"
# Words that announce a secret, in any case and also as the end of a longer name.
SECRET_WORD = r"(?i:passw(?:or)?d|token|secret|(?:api|access|secret)[ _-]?key)"
ANNOUNCED = rf"{SECRET_WORD}[\"']?\h*+[:=]++>?+\h*+[\"']?"
# All between quotes, or else up to the last letter or digit before a space or quote.
VALUE = r"(?:(?<=\")[^\p{L}\p{N}\"\n]*+[\p{L}\p{N}][^\"\n]*+(?=\")|(?<=')[^\p{L}\p{N}'\n]*+[\p{L}\p{N}][^'\n]*+(?=')|[^\s\"']*[\p{L}\p{N}])"
SECRET = rf"(?<!\w)AKIA[A-Z0-9]{{16}}(?!\w)|{ANNOUNCED}{VALUE}"
CARD = r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])"
# Four numbers after a word like "version" are no address.
ADDRESS = r"(?<![\w.])(?<!(?i:version|release|build|section) )(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
IBAN = r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
IDENTITY = r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])"
# With a country code, as ten digits in three groups, or as five pairs.
PHONE = (
    r"(?<![\w.])(?:\+\d{1,3}(?:[ ./-]?(?:\(\d{1,4}\)|\d)){6,13}"
    r"|(?:\(\d{3}\)|\d{3})[ .-]\d{3}[ .-]\d{4}|0\d(?:[ .-]\d{2}){4})(?![\w-])"
)
# Titles that announce a name, by gender.
MEN = ("Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "господин", "Господин")
WOMEN = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "госпожа", "Госпожа")
ACADEMIC = ("Dr", "Prof", "Professor", "Professorin", "Доктор", "доктор")
TITLE = rf"(?<![\w\p{{L}}])(?:(?:{'|'.join(MEN + WOMEN + ACADEMIC)})\.? ){{1,3}}"
# A capitalised word without a possessive ending.
PROPER = r"\p{Lu}[\p{L}'-]+(?<!'s|['-])"
NAME = rf"{TITLE}{PROPER}(?: {PROPER})?"
ENTITY = "|".join((EMAIL, SECRET, IBAN, CARD, ADDRESS, IDENTITY, PHONE, NAME))
# Only texts with one of these can hold an entity.
HINT = rf"[0-9@]|{SECRET_WORD}|{TITLE}"

# Syllables of invented names by script; first names end by gender.
LATIN = "ba be bo da de do fa fe ga ge ka ke la le li lo ma me mi mo na ne no pa pe ra re ri ro sa se si ta te ti to va ve vi"
CYRILLIC = "ба бе бо ва ве ви га го да де до за зо ка ке ко ла ле ли ло ма ме ми мо на не но па по ра ре ри ро са се со та те то"
ENDINGS = {"man": ("n", "н"), "woman": ("na", "на"), "surname": ("r", "р")}


def entities(text) -> Column:
    """All detected entities of a text, in order; null has none."""
    found = F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))
    return F.when(F.col(text).rlike(HINT), found).otherwise(F.array().cast("array<string>"))


def _names(found: Column) -> Column:
    """First names and surnames of the titled persons among the entities of a text, as written."""
    titled = F.filter(found, lambda e: e.rlike(f"^{TITLE}"))
    return F.array_distinct(F.flatten(F.transform(titled, lambda e: F.split(F.regexp_replace(e, f"^{TITLE}", ""), " "))))


def _with_mentions(names: Column) -> Column:
    """Pattern of all entities and of the names where they stand without a title."""
    written = F.flatten(F.transform(names, lambda n: F.array(n, F.upper(n), F.initcap(n))))
    # In falling order a longer name comes before its own beginning.
    words = F.array_join(F.sort_array(F.array_distinct(written), asc=False), "|")
    return F.concat(F.lit(rf"{ENTITY}|(?<![\p{{L}}\p{{N}}_])(?=\p{{Lu}})(?:"), words, F.lit(r")(?![\p{L}\p{N}_])"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _kind(entity: Column) -> Column:
    return (
        F.when(entity.rlike(f"^(?:{EMAIL})$"), "email")
        .when(entity.rlike(f"^(?:{ADDRESS})$"), "address")
        .when(entity.rlike(f"^(?:{IBAN})$"), "iban")
        .when(entity.rlike(f"^(?:{CARD})$"), "card")
        .when(entity.rlike(f"^(?:{IDENTITY})$"), "identity")
        .when(entity.rlike(f"^(?:{PHONE})$"), "phone")
        .when(entity.rlike(f"^(?:{NAME})$"), "name")
        .otherwise("secret")
    )


def identities(entity: Column) -> Column:
    """What an entity names, written alike for all its spellings: an array of strings
    that start with a kind. A person's surname and first name stand apart."""
    names = F.split(F.lower(F.regexp_replace(entity, f"^{TITLE}", "")), " ")
    # An academic title tells no gender; there the ending of the first name decides.
    woman = entity.rlike(f"^(?:{TITLE})?.*(?<![\\w\\p{{L}}])(?:{'|'.join(WOMEN)})[. ]")
    man = entity.rlike(f"(?<![\\w\\p{{L}}])(?:{'|'.join(MEN)})[. ]") | (~woman & ~F.element_at(names, 1).rlike("[aeiая]$"))
    surname = F.concat(F.lit("surname "), F.element_at(names, -1))
    first = F.concat(F.when(man, "man ").otherwise("woman "), F.element_at(names, 1))
    kind = _kind(entity)
    return (
        F.when(kind == "name", F.when(F.size(names) > 1, F.array(first, surname)).otherwise(F.array(surname)))
        .when(kind == "email", F.array(F.concat(F.lit("email "), F.lower(entity))))
        .when(kind == "phone", F.array(F.concat(F.lit("phone "), F.right(_digits(entity), F.lit(10)))))
        .when(kind == "iban", F.array(F.concat(F.lit("iban "), F.replace(entity, F.lit(" "), F.lit("")))))
        .when(kind.isin("card", "identity"), F.array(F.concat(kind, F.lit(" "), _digits(entity))))
        .when(kind == "secret", F.array(F.concat(F.lit("secret "), F.regexp_replace(entity, f"^{ANNOUNCED}", ""))))
        .otherwise(F.array(F.concat(kind, F.lit(" "), entity)))
    )


def _byte(digest: Column, k) -> Column:
    """The k-th of 60 numbers from 0 to 255 in a hex digest."""
    return F.conv(F.substr(digest, F.pmod(k, F.lit(60)) * 2 + 1, F.lit(2)), 16, 10).cast("int")


def _like(value: Column, digest: Column) -> Column:
    """``value`` with every digit and Latin letter replaced by one of its class; a
    hexadecimal value stays one."""
    letters = F.when(value.rlike("^[0-9a-f]{16,}$|^[0-9A-F]{16,}$"), 6).otherwise(26)

    def char(c, k):
        drawn = _byte(digest, k)
        return (
            F.when(c.between("0", "9"), F.char(F.pmod(drawn, F.lit(10)) + 48))
            .when(c.between("a", "z"), F.char(F.pmod(drawn, letters) + 97))
            .when(c.between("A", "Z"), F.char(F.pmod(drawn, letters) + 65))
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(value, ""), char), "")


def _valid_iban(country: Column, account: Column) -> Column:
    """An IBAN with the check digits of its country and account: the number is 1 modulo 97."""

    def add(total, c):
        value = F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
        return F.pmod(total * F.when(value > 9, 100).otherwise(10) + value, F.lit(97))

    rest = F.aggregate(F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), add)
    return F.concat(country, F.lpad((98 - rest).cast("string"), 2, "0"), account)


def _invented(kind: Column, value: Column, digest: Column, retry: Column) -> Column:
    """A made-up name of four syllables, and one more for each retry."""
    cyrillic = value.rlike(r"\p{IsCyrillic}")
    ending = F.lit(None)
    for name, (latin, other) in ENDINGS.items():
        ending = F.when(kind == name, F.when(cyrillic, other).otherwise(latin)).otherwise(ending)
    syllables = F.when(cyrillic, F.split(F.lit(CYRILLIC), " ")).otherwise(F.split(F.lit(LATIN), " "))
    drawn = F.transform(F.sequence(F.lit(0), retry + 3), lambda k: F.get(syllables, F.pmod(_byte(digest, k), F.size(syllables))))
    return F.concat(F.array_join(drawn, ""), ending)


def surrogate(identity: Column, retry: Column, key: str) -> Column:
    """The surrogate of an identity, of the same kind and with the same prefix."""

    def draw(x):
        kind, digest = F.substring_index(x["identity"], " ", 1), x["digest"]
        value = F.substr(x["identity"], F.length(kind) + 2)
        like = _like(F.regexp_replace(value, r"[^\p{ASCII}]", "x"), digest)
        address = F.concat_ws(".", F.pmod(_byte(digest, F.lit(0)), F.lit(223)) + 1, *[_byte(digest, F.lit(k)) for k in (1, 2, 3)])
        card = F.concat(F.left(value, F.lit(1)), F.substr(like, F.lit(2)))
        body = F.left(card, F.length(card) - 1)
        valid = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string"))), lambda c: F.call_function("luhn_check", c))
        access = F.concat(F.lit("AKIA"), F.substr(like, F.lit(5)))
        # Short secrets have few others of their format, so each retry adds a character.
        secret = F.concat(like, F.left(digest, x["retry"]))
        drawn = (
            F.when(kind == "email", F.concat(F.regexp_replace(like, r"\.[^.]*$", ""), F.lit(".example")))
            .when(kind == "address", address)
            .when(kind == "card", F.when(F.call_function("luhn_check", value), F.get(valid, F.lit(0))).otherwise(card))
            .when(kind == "iban", _valid_iban(F.left(value, F.lit(2)), F.substr(like, F.lit(5))))
            .when(kind.isin("phone", "identity"), like)
            .when(kind == "secret", F.when(value.rlike("^AKIA[A-Z0-9]{16}$"), access).otherwise(secret))
            .otherwise(_invented(kind, value, digest, x["retry"]))
        )
        return F.concat(kind, F.lit(" "), drawn)

    digest = F.sha2(F.concat_ws("\n", F.lit(key), identity, retry.cast("string")), 512)
    # A lambda's argument is computed once, an outer expression for every character.
    return F.get(F.transform(F.array(F.struct(identity.alias("identity"), digest.alias("digest"), retry.alias("retry"))), draw), F.lit(0))


def _written(entity: Column, surrogates: Column) -> Column:
    """Surrogates in the format of an entity."""

    def fill(x):
        source, drawn = x["entity"], x["drawn"]
        value = lambda s: F.regexp_replace(s, "^[a-z]+ ", "")
        digits = value(F.get(drawn, F.lit(0)))

        def digit(c, k):
            after = F.length(_digits(F.substr(source, k + 2)))
            place = F.length(digits) - after
            return F.when(c.between("0", "9") & (place > 0), F.substr(digits, place, F.lit(1))).otherwise(c)

        # Spaces of an IBAN stay where they are.
        spaced = lambda c, k: F.when(c == " ", c).otherwise(F.substr(digits, F.length(F.replace(F.left(source, k + 1), F.lit(" "), F.lit(""))), F.lit(1)))
        name = F.array_join(F.transform(drawn, lambda s: F.initcap(value(s))), " ")
        return (
            F.when(F.get(drawn, F.lit(0)).rlike("^(card|phone|identity) "), F.array_join(F.transform(F.split(source, ""), digit), ""))
            .when(F.get(drawn, F.lit(0)).startswith("iban "), F.array_join(F.transform(F.split(source, ""), spaced), ""))
            .when(F.get(drawn, F.lit(0)).rlike("^(man|woman|surname) "), F.concat(F.regexp_extract(source, f"^{TITLE}", 0), name))
            .when(F.get(drawn, F.lit(0)).startswith("secret "), F.concat(F.regexp_extract(source, f"^{ANNOUNCED}", 0), digits))
            .otherwise(digits)
        )

    return F.get(F.transform(F.array(F.struct(entity.alias("entity"), surrogates.alias("drawn"))), fill), F.lit(0))


def _retries(known: DataFrame, key: str, scratch: Scratch) -> DataFrame:
    """Identities whose surrogate must be drawn again, with how often: ``(identity, retry)``."""
    drawn = scratch.save(known.withColumn("retry", F.lit(0)))
    while True:
        made = scratch.save(drawn.withColumn("made", surrogate(F.col("identity"), F.col("retry"), key)))
        owner = made.groupBy("made").agg(F.min("identity").alias("owner"), F.count("*").alias("n")).where("n > 1")
        shared = made.join(owner, "made").where("identity <> owner").select("identity")
        taken = made.join(known.select(F.col("identity").alias("made")), "made", "left_semi").select("identity")
        clashing = scratch.save(shared.union(taken).distinct())
        if clashing.isEmpty():
            return drawn.where("retry > 0")
        again = clashing.withColumn("again", F.lit(1))
        drawn = scratch.save(
            drawn.join(again, "identity", "left").select("identity", (F.col("retry") + F.coalesce("again", F.lit(0))).alias("retry"))
        )


def _mentions(docs: DataFrame, found: DataFrame, scratch: Scratch) -> DataFrame:
    """Names that stand in texts with or without a title: ``(_llm_text, written, identity)``.

    A word is a name if any text has it after a title. Capitalised words of all texts are joined
    with these names, so a person is found in every text that mentions them.
    """
    word = F.upper(F.substring_index("identity", " ", -1))
    names = found.where(F.col("identity").rlike("^(man|woman|surname) ")).groupBy(word.alias("_name")).agg(F.min("identity").alias("identity"))
    names = scratch.save(names)
    if names.isEmpty():
        return docs.select(F.xxhash64("text").alias("_llm_text"), F.lit("").alias("written"), F.lit("").alias("identity")).limit(0)
    capital = F.array_distinct(F.regexp_extract_all("text", F.lit(rf"(?<![\p{{L}}\p{{N}}_]){PROPER}"), F.lit(0)))
    words = docs.select(F.xxhash64("text").alias("_llm_text"), F.explode(capital).alias("written"))
    return words.withColumn("_name", F.upper("written")).join(small_side(names), "_name").select("_llm_text", "written", "identity").distinct()


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, plus ``n_replaced`` (long).

    Finds e-mail and IP addresses, card, bank account, phone and identity numbers, access keys,
    what follows words like "password:" or "api_key =", and names after a title. A first name or
    surname that stands after a title in any text is replaced in all texts, wherever it is a word
    with a capital letter. Rows stay as they are otherwise; a null text stays null, and repeated
    texts get the same surrogates. An existing column ``n_replaced`` is replaced.
    """
    scratch = Scratch(docs.sparkSession)
    found = docs.select(F.xxhash64("text").alias("_llm_text"), F.explode(entities("text")).alias("entity")).distinct()
    found = scratch.save(found.select("_llm_text", F.explode(identities(F.col("entity"))).alias("identity")))
    retries = _retries(scratch.save(found.select("identity").distinct()), key, scratch)
    mentions = scratch.save(_mentions(docs, found, scratch))
    again = F.map_from_entries(F.collect_set(F.struct("identity", "retry"))).alias("_llm_retries")
    everywhere = found.union(mentions.select("_llm_text", "identity"))
    again = scratch.save(everywhere.join(retries, "identity").groupBy("_llm_text").agg(again))
    known = mentions.groupBy("_llm_text").agg(F.collect_set("written").alias("_llm_names"), F.collect_set("identity").alias("_llm_known"))
    marked = docs.withColumn("_llm_text", F.xxhash64("text")).join(small_side(again), "_llm_text", "left")
    marked = marked.join(small_side(scratch.save(known)), "_llm_text", "left").withColumn("_llm_found", entities("text"))
    none = F.array().cast("array<string>")
    marked = marked.withColumn("_llm_names", F.array_union(_names(F.col("_llm_found")), F.coalesce("_llm_names", none)))
    named = F.size("_llm_names") > 0
    marked = marked.withColumn("_llm_pattern", F.when(named, _with_mentions(F.col("_llm_names"))))
    # Persons that the text itself has after a title come before namesakes in other texts.
    persons = F.flatten(F.transform(F.filter("_llm_found", lambda e: e.rlike(f"^{TITLE}")), identities))
    marked = marked.withColumn("_llm_persons", F.when(named, F.concat(persons, F.coalesce("_llm_known", none))).otherwise(none))
    mentioned = F.regexp_extract_all("text", F.col("_llm_pattern"), F.lit(0))
    marked = marked.withColumn("_llm_found", F.when(named, mentioned).otherwise(F.col("_llm_found")))

    def replaced(entity):
        retry = lambda i: F.coalesce(F.try_element_at("_llm_retries", i), F.lit(0))
        person = F.filter("_llm_persons", lambda i: F.upper(F.substring_index(i, " ", -1)) == F.upper(entity))
        named = F.when(F.size(person) > 0, F.slice(person, 1, 1)).otherwise(identities(entity))
        return _written(entity, F.transform(named, lambda i: surrogate(i, retry(i), key)))

    between = F.when(named, F.split("text", F.col("_llm_pattern"), -1)).otherwise(F.split("text", ENTITY, -1))
    pieces = F.zip_with(between, F.transform("_llm_found", replaced), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    others = [c for c in docs.columns if c not in ("text", "n_replaced")]
    return marked.select(
        *others,
        F.when(F.size("_llm_found") > 0, F.array_join(pieces, "")).otherwise(F.col("text")).alias("text"),
        F.size("_llm_found").cast("long").alias("n_replaced"),
    )
