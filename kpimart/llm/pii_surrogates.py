"""Replace personal data by keyed stand-ins of the same kind and shape.

Found are e-mail addresses, international and national phone numbers, IPv4
addresses, payment card numbers, secrets (access keys, passwords, tokens) and
people named after a form of address, with all other mentions of their names in
the same text. The same original always gets the same stand-in, so
references stay linked, and different originals get different ones. Everything
is made of Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpimart.llm.text_measures import let
from kpimart.sources.workspace import stored

# Forms of address with the gender they state.
MALE = "Mr|Herr|Señor|Monsieur|господин"
FEMALE = "Mrs|Ms|Miss|Frau|Señora|Madame|госпожа"

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)++"
# North American numbers have a fixed length, so a number after them is not taken in; others have 7 to 15 digits.
_AMERICAN = r"(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[2-9][0-9]{2}[ .-][0-9]{4}(?!\w)"
PHONE = r"\+(?:1[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}|[0-9](?:[ ./()-]{0,3}[0-9]){6,14})(?![0-9])"
# With a trunk zero, but not a date such as 01.02.2020; or in any form after a word for telephone.
_TRUNK = r"(?!0[0-9][ ./-][0-9]{2}[ ./-][0-9]{4}(?!\w))\(?0[1-9](?:[ ./()-]{0,2}[0-9]){7,10}(?!\w)"
_NAMED = r"(?<=(?i:phone|mobile|tel|fax|téléphone|tél|teléfono|móvil|telefon|handy|телефон|тел)[.:]{0,2} {0,2})\(?[0-9](?:[ ./()-]{0,2}[0-9]){6,14}(?!\w)"
NATIONAL_PHONE = rf"(?=[(0-9])(?<![\w+]|[0-9][.,/-])(?:{_AMERICAN}|{_TRUNK}|{_NAMED})"
IPV4 = rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?![\w]|\.[0-9])"
CARD = r"(?<![\w.])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![\w])"
ACCESS_KEY = r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)"
SECRET = r"(?<!\w)(?i:password|passwd|secret|token|api_key)[ ]?[=:][ ]?[\"']?[^\s\"']{8,}"
# A name is an initial or a capitalised word, perhaps with hyphens or apostrophes, after any number of particles.
_NAME = (r"(?:(?:van|von|vom|der|den|ter|ten|zu|de|del|della|di|da|dos|du|la|le|el|al|bin|y) )*+"
         r"(?:\p{Lu}\.|\p{Lu}(?= \p{Lu}\p{L})|\p{Lu}(?:['’]\p{Lu})?[\p{L}\p{M}]++(?:[-'’]\p{Lu}[\p{L}\p{M}]++)*+)")
PERSON = rf"(?<!\w)(?:{MALE}|{FEMALE})\.? {_NAME}(?: {_NAME})*+"
ENTITY = "|".join((EMAIL, PHONE, IPV4, CARD, ACCESS_KEY, SECRET, NATIONAL_PHONE, PERSON))
# Where runs of letters begin and end.
_EDGE = r"(?<=[\p{L}\p{M}])(?![\p{L}\p{M}])|(?<![\p{L}\p{M}])(?=[\p{L}\p{M}])"
_NAME_PART = r"^\p{Lu}[\p{L}\p{M}]+$"

# Syllables of made-up names, by script.
LATIN = "ba be bo da de do fa fe ga go ka ke ko la le lo ma me mo na ne no pa pe ra re ro sa se ta te to".split()
ALPHABETS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ"
CYRILLIC = "ба бе бо да де до фа фе га го ка ке ко ла ле ло ма ме мо на не но па пе ра ре ро са се та те то".split()


def _byte(digest: Column, i: Column | int) -> Column:
    """Byte `i` of a hexadecimal digest, as a number; after the last comes the first again."""
    return F.conv(F.substring(digest, (F.lit(i) % 32) * 2 + 1, F.lit(2)), 16, 10).cast("int")


def _same_shape(value: Column, digest: Column) -> Column:
    """Digits become digits and letters letters of the same case; other characters stay."""
    # Computed once, not for every character.
    facts = F.struct(F.split(value, "").alias("chars"), F.when(value.rlike("^[0-9a-f]+$"), 6).otherwise(26).alias("letters"), digest.alias("digest"))

    def shaped(known: Column) -> Column:
        def swap(char: Column, i: Column) -> Column:
            n = _byte(known["digest"], i)
            return (F.when(char.rlike("[0-9]"), (n % 10).cast("string"))
                    .when(char.rlike(r"\p{Lu}"), F.char(F.lit(65) + n % known["letters"]))
                    .when(char.rlike(r"\p{L}"), F.char(F.lit(97) + n % known["letters"])).otherwise(char))

        return F.array_join(F.transform(known["chars"], swap), "")

    return let(facts, shaped)


def _after(value: Column, kept: str, digest: Column) -> Column:
    """Keep the start that matches `kept` and change the rest."""
    return let(F.regexp_extract(value, kept, 0),
               lambda head: F.concat(head, _same_shape(F.substring(value, F.length(head) + 1, F.length(value)), digest)))


def _card(value: Column, digest: Column) -> Column:
    """Keeps the network digit and the separators; the last digit makes the checksum right."""
    body = _after(F.regexp_replace(value, "[0-9]$", ""), "^[0-9]", digest)

    def checked(text: Column) -> Column:
        digits = F.reverse(F.split(F.regexp_replace(text, "[^0-9]", ""), ""))
        doubled = F.transform(digits, lambda d, i: d.cast("int") * F.when(i % 2 == 0, 2).otherwise(1))
        total = F.aggregate(doubled, F.lit(0), lambda a, d: a + F.when(d > 9, d - 9).otherwise(d))
        return F.concat(text, ((10 - total % 10) % 10).cast("string"))

    return let(body, checked)


def _person(value: Column, digest: Column, key: Column) -> Column:
    """Every name is changed by itself, so that a surname alone still refers to the same person.

    Particles and signs stay. Initials move along the alphabet by a step that
    depends on the surname, so that those of one family stay apart.
    """
    title = F.regexp_extract(value, r"^\S+ ", 0)
    facts = F.struct(
        F.split(F.substring(value, F.length(title) + 1, F.length(value)), " ").alias("names"),
        value.rlike(r"\p{IsCyrillic}").alias("cyrillic"), value.rlike(f"^(?:{FEMALE})").alias("female"),
        F.regexp_extract(digest, "#.*", 0).alias("retry"))
    # Computed once, not for every name.
    return F.concat(title, let(facts, lambda known: _renamed(known, key)))


def _renamed(known: Column, key: Column) -> Column:
    names, cyrillic, female = known["names"], known["cyrillic"], known["female"]
    secret = lambda name: F.sha2(F.concat(key, name, known["retry"]), 256)

    def stand_in(name: Column, given: Column) -> Column:
        own = secret(name)

        def spell(syllables: list[str], ends: tuple[str, str]) -> Column:
            parts = [F.element_at(F.array(*map(F.lit, syllables)), _byte(own, k) % 32 + 1) for k in range(5)]
            end = F.when(given & female, ends[0]).when(given, ends[1]).otherwise("")
            return F.concat(F.initcap(F.concat(*parts)), end)

        return F.when(cyrillic, spell(CYRILLIC, ("на", "н"))).otherwise(spell(LATIN, ("na", "n")))

    def initial(letter: Column) -> Column:
        step = _byte(secret(F.element_at(names, -1)), 0)
        moved = lambda letters: F.substring(F.lit(letters), (F.position(letter, F.lit(letters)) + step % (len(letters) - 1)) % len(letters) + 1, F.lit(1))
        return F.when(cyrillic, moved(ALPHABETS[1])).otherwise(moved(ALPHABETS[0]))

    def changed(name: Column, i: Column) -> Column:
        return F.array_join(F.transform(F.split(name, _EDGE), lambda part: F.when(part.rlike(_NAME_PART), stand_in(part, i < F.size(names) - 1))
                                        .when(part.rlike(r"^\p{Lu}$"), initial(part)).otherwise(part)), "")

    return F.array_join(F.transform(names, changed), " ")


def surrogate(value: Column, attempt: Column, key: str) -> Column:
    """The stand-in of one found entity; another attempt gives another one."""
    secret = F.lit(key)
    retry = F.when(attempt > 0, F.concat(F.lit("#"), attempt.cast("string"))).otherwise("")

    def by_kind(digest: Column) -> Column:
        octets = F.concat_ws(".", *[_byte(digest, i).cast("string") for i in range(4)])
        return (F.when(value.rlike(f"^(?:{PERSON})$"), _person(value, F.concat(digest, retry), secret))
                .when(value.rlike(f"^(?:{EMAIL})$"), F.concat(
                    _same_shape(F.regexp_extract(value, r"^(.*)\.", 1), digest), F.regexp_extract(value, r"\.[^.]*$", 0)))
                .when(value.startswith("+"), _after(value, r"^\+(?:[0-9]{1,3}(?=[ .(-])|[0-9])", digest))
                .when(value.rlike(f"^{IPV4}$"), octets)
                .when(value.startswith("AKIA"), _after(value, "^AKIA", digest))
                .when(value.rlike(f"^{CARD}$"), _card(value, digest))
                .when(value.rlike("^[(0-9]"), _after(value, r"^\(?0?", digest))
                .otherwise(_after(value, r"^\w+ ?[=:] ?[\"']?", digest)))

    inner = F.sha2(F.concat(secret, value, retry), 256)
    return let(F.sha2(F.concat(secret, inner), 256), by_kind)


def clashing_entities(values: DataFrame, key: str) -> DataFrame:
    """Of the distinct originals in `values`, those that need a further attempt: (value, attempt), with attempt above 0.

    A stand-in may neither equal another original's stand-in nor any original
    found in the corpus. Clashes are rare, so the loop ends after a few steps.
    """
    tries = values.select("value", F.lit(0).alias("attempt"))
    while True:
        named = tries.withColumn("surrogate", surrogate(F.col("value"), F.col("attempt"), key))
        shared = named.groupBy("surrogate").agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("owner")).where("n > 1")
        lost = named.join(shared, "surrogate").where(F.col("value") != F.col("owner")).select("value")
        real = named.join(values.select(F.col("value").alias("surrogate")), "surrogate").select("value")
        again = stored(lost.union(real).distinct().withColumn("more", F.lit(1)), "clashes")
        if again.isEmpty():
            return tries.where("attempt > 0")
        tries = stored(tries.join(again, "value", "left").select(
            "value", (F.col("attempt") + F.coalesce("more", F.lit(0))).alias("attempt")), "attempts")


def other_mentions(parts: Column, people: Column) -> Column:
    """Text parts with the names of `people` (value, stand_in) replaced where they stand without a form of address."""

    def names(field: str) -> Column:
        return F.flatten(F.transform(people, lambda p: F.split(F.regexp_replace(p[field], r"^\S+ ", ""), _EDGE)))

    def mentioned(known: Column) -> Column:
        """Of the names, those that the parts hold; most texts have none, and comparing sets takes no time."""
        words = F.split(F.array_join(parts, " "), _EDGE)
        return let(F.array_intersect(known["name"], words), lambda found: F.when(F.size(found) > 0, swap(known)).otherwise(parts))

    def swap(known: Column) -> Column:
        def word(w: Column) -> Column:
            at = F.array_position(known["name"], w)
            return F.when(w.rlike(_NAME_PART) & (at > 0), F.get(known["stand_in"], (at - 1).cast("int"))).otherwise(w)

        return F.transform(parts, lambda part: F.array_join(F.transform(F.split(part, _EDGE), word), ""))

    return let(F.struct(names("value").alias("name"), names("stand_in").alias("stand_in")), mentioned)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """`docs` with the personal data in `text` replaced; all other columns stay as they are.

    Null and empty texts stay as they are, equal texts stay equal, and an empty
    table gives an empty one. key: secret text; other keys give other stand-ins.
    """
    text = F.col("d.row.text")
    entities = F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))
    whole = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key")).alias("d")
    found = stored(whole.select("text_key", F.explode(F.array_distinct(entities)).alias("value")).distinct(), "entities")
    clashes = clashing_entities(found.select("value").distinct(), key)
    # Which texts hold which clashing originals; nearly always none.
    exceptions = stored(found.join(clashes, "value").groupBy("text_key").agg(
        F.map_from_entries(F.collect_list(F.struct("value", "attempt"))).alias("attempts")), "exceptions")

    def attempt(value: Column) -> Column:
        return F.coalesce(F.element_at("e.attempts", value), F.lit(0))

    stand_ins = F.transform(entities, lambda v: surrogate(v, attempt(v), key))
    between = F.split(text, ENTITY, -1)

    def rewrite(stand_ins: Column) -> Column:
        people = F.filter(F.arrays_zip(entities.alias("value"), stand_ins.alias("stand_in")), lambda e: e["value"].rlike(f"^(?:{PERSON})$"))
        return let(people, lambda people: F.array_join(F.zip_with(
            F.when(F.size(people) > 0, other_mentions(between, people)).otherwise(between), stand_ins,
            lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), ""))

    rewritten = let(stand_ins, rewrite)
    joined = whole.join(exceptions.alias("e"), "text_key", "left")
    return joined.select(*[
        F.when(text.rlike(ENTITY), rewritten).otherwise(text).alias("text") if name == "text" else F.col("d.row")[name].alias(name)
        for name in docs.columns])
